"""Structured Streaming jobs over delivered bar files."""
