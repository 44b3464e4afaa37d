"""Structured Streaming jobs over arriving sales data."""
