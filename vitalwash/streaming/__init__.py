"""Structured Streaming jobs: the micro-batch cleaner and the typed-readings
stream."""
