"""Structured Streaming jobs over the live event log and landed readings."""
