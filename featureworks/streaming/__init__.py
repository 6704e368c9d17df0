"""Structured Streaming jobs: each reads its tables as streams and checkpoints its progress."""
