"""Sinks: archive, store and text writers."""
