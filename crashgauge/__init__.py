"""Road-accident severity analytics on Apache Spark: from raw CSV to evaluated classifiers."""

__version__ = "0.1.0"
