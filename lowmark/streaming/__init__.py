"""Structured Streaming jobs that commit each micro-batch to a store exactly once."""
