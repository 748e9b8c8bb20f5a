"""Structured Streaming jobs that resume after a restart without writing duplicate rows."""
