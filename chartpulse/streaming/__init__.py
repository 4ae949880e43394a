"""Incremental jobs that keep result tables current as input rows arrive."""
