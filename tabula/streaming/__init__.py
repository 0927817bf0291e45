"""Structured Streaming jobs: file-stream sources, checkpoints and replay-safe sinks."""
