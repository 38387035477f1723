"""Structured Streaming forms of the fraud check, session table and topic jobs."""
