"""Readers and writers at the edges of the library."""

from telcomart.sources.tables import RawTables

__all__ = ["RawTables"]
