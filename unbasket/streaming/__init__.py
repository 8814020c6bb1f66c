"""Structured Streaming jobs that process a delivery incrementally as its files arrive."""
