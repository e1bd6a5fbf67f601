"""Structured Streaming jobs that update tables as slices, plans and request counts arrive."""
