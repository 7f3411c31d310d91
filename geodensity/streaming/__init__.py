"""Structured Streaming jobs over delivered trip files."""
