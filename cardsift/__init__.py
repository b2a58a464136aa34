"""Curate card transactions and analyse fraud with PySpark."""

__version__ = "0.2.0"
