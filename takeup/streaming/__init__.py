"""Structured Streaming jobs that watch a landing directory and resume from their checkpoint."""
