"""Structured Streaming jobs: tail arriving logs and keep live summaries current."""
