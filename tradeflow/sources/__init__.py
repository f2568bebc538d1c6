"""Readers for the feed, trade log files and dimension tables."""
