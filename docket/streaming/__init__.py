"""Structured Streaming versions of the intake, extraction and ticket jobs."""
