"""Structured Streaming jobs for the warehouse."""
