"""Streaming jobs over log files as they arrive."""
