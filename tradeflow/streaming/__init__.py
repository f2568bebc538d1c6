"""Structured Streaming jobs over the trade feed and the lag samples."""
