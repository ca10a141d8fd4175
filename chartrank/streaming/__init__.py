"""Structured Streaming jobs over the topic of chart messages."""
