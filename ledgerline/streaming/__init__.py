"""Structured Streaming jobs: continuous order cleansing and metric alerts."""
