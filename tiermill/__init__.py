"""PySpark jobs that ingest, clean and aggregate open datasets."""

__version__ = "0.1.0"
