"""Structured Streaming queries and the publishing helpers that make their outputs replay-safe."""
