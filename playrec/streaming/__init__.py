"""Structured Streaming jobs that keep the extracted tables current as plays arrive."""
