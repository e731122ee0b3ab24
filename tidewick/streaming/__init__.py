"""Structured Streaming jobs that match the batch results regardless of micro-batching, arrival order or restarts."""
