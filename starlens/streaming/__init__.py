"""Structured Streaming jobs that keep the batch reports current as rows arrive."""
