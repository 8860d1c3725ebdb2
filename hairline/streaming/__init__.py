"""Structured Streaming jobs. Late and duplicate rows are counted exactly once, even across restarts."""
