"""Structured Streaming queries over the playlist message stream."""
