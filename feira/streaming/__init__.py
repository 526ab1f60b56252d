"""Structured Streaming jobs that keep reports current while raw rows arrive as files."""
