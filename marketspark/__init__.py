"""Spark jobs for daily market bars: ingest, gap filling, features, regime models, serving and monitoring."""

__version__ = "0.1.0"
