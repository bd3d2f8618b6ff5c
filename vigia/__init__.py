"""Vigía: PySpark jobs for bank fraud reporting."""

__version__ = "0.1.0"
