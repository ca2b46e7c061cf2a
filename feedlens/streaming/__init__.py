"""Structured Streaming jobs: closed 15-minute slots and live anomaly alerts."""
