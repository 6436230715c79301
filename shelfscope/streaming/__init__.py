"""Structured Streaming jobs over the upload log."""
