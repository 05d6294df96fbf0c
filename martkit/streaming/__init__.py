"""Structured Streaming versions of the lake and port dimension jobs."""
