"""Structured Streaming jobs that consume the CDC topics and the CSV landing directory."""
