"""Schemas and readers for the input tables."""

from aerotally.sources.reader import SchemaError, Sources, open_sources

__all__ = ["SchemaError", "Sources", "open_sources"]
