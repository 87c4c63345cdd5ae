"""Structured Streaming jobs with checkpointed sinks and keyed state."""
