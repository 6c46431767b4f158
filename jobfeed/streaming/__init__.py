"""Structured Streaming jobs over landing folders, with durable progress in checkpoints."""
