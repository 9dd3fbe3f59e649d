"""Structured Streaming versions of the cleaning, de-duplication and report jobs."""
