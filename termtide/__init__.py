"""Load large texts from object storage and score their terms with online TF-IDF, on Spark."""

__version__ = "0.1.0"
