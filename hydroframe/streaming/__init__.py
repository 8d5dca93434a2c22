"""Structured Streaming jobs: daily state from arriving rows, conversion from arriving files."""
