"""Structured Streaming jobs over the result and feature topics."""
