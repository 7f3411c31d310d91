"""Readers for trip and zone data and writers for results."""
