"""Training-data operators over document tables: cleaning, deduplication, search, sharding, packing and archives."""
