"""Structured Streaming jobs: continuous story load, roll-ups and landing monitoring."""
