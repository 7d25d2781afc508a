"""Structured Streaming jobs (see :mod:`millrace.streaming.jobs`)."""
