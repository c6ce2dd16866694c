"""Spark jobs and queries for the events of a browser typing game."""

__version__ = "0.1.0"
