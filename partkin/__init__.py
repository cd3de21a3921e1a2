"""Spark jobs that identify interchangeable electronic parts."""

__version__ = "0.1.0"
