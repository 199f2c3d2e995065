"""Validated, query-ready star schemas of official statistics, built with Spark."""

__version__ = "0.1.0"
