"""Structured Streaming jobs over raw scout files arriving in a folder."""

__all__ = [
]
