"""Structured Streaming jobs over flight deliveries and extract files as they arrive."""
