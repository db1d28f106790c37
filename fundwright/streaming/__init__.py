"""Structured Streaming implementations of the load and monitoring jobs."""
