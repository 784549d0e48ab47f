"""Structured Streaming jobs over worksheet exports as they arrive."""
