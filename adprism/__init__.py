"""Advertising performance, copy ranking and audience analysis on Apache Spark."""

__version__ = "0.1.0"
