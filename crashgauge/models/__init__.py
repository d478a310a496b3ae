"""Feature encoding and classifiers trained with MLlib."""
