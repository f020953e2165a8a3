"""Structured Streaming jobs. All accept late data and resume from their checkpoints with exactly-once semantics."""
