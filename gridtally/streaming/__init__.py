"""Structured Streaming jobs that read from the price topic and the download folder."""
