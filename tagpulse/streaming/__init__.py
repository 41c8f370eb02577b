"""Structured Streaming jobs: the same operators as the batch plans, run on
streams with watermarks and checkpoints."""
