"""Tallyhouse cleans, validates and analyzes raw tables, logs and JSON feeds with PySpark."""

__version__ = "0.1.0"
