"""Spark jobs that build the bronze, silver and gold layers of a film catalogue."""

__version__ = "0.1.0"
