"""Structured Streaming jobs that keep marketplace tables current as files land."""
