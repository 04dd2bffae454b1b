"""Structured Streaming jobs that incrementally update a store's tables as data arrives."""
