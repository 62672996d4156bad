"""Restartable Structured Streaming versions of landing and cleaning."""
