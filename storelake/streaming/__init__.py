"""Structured Streaming jobs. All of them accept late data and resume after a restart."""
