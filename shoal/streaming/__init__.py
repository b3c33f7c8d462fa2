"""Structured Streaming jobs: delivery notices from the store listing and
decoded archive responses."""
