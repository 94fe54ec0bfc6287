"""Structured Streaming jobs over dump lines arriving continuously."""
