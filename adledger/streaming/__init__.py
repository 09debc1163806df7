"""Structured Streaming jobs over pushed files and arriving readings."""
