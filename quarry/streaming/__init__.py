"""Structured Streaming jobs over folders of arriving files, with checkpoints."""
