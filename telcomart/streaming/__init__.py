"""Structured Streaming jobs over arriving usage export files."""
