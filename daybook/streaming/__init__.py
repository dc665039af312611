"""Structured Streaming jobs over sales extract files as they land."""
