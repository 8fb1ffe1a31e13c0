"""Spark jobs that track software defects and forecast which ones will escape to customers."""

__version__ = "0.1.0"
