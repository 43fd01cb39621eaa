"""Structured Streaming jobs that keep the store's tables current from the
order topic."""
