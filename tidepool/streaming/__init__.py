"""Structured Streaming: runners and stateful jobs."""
