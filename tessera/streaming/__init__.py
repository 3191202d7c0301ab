"""Structured Streaming jobs over web-log files arriving in a folder."""
