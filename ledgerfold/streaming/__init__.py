"""Structured Streaming versions of the jobs, with support for replaying a stored feed."""
