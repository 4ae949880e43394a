"""Feature preprocessing, training, evaluation and scoring with MLlib."""
