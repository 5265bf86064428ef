"""Structured Streaming sources, sinks and runners for the stream jobs."""
