"""Structured Streaming jobs that keep monthly and per-stay tables current as rows arrive."""
