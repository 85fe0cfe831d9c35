"""Structured Streaming versions of the tip roll-ups."""
