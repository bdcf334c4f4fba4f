"""Batch and streaming analytics over blockchain ledger exports, built on PySpark."""

__version__ = "0.1.0"
