"""Structured Streaming jobs: the same transforms as batch, per micro-batch."""
