"""Telemetry analytics for a fleet of connected exercise bikes, on PySpark."""

__version__ = "0.1.0"
