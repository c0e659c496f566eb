"""Incremental jobs that update stored tables by processing only changed data instead of the full history."""
