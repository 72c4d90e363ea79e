"""Load, validate, report on and model taxi trip records with PySpark."""

__version__ = "0.1.0"
