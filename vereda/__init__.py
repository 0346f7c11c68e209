"""Vereda: ingest, clean, warehouse and analyse migration data with PySpark."""

__version__ = "0.1.0"
