"""Continuous request pulls with Structured Streaming."""
