"""Structured Streaming jobs: environment history, current multipliers and movement scoring."""
