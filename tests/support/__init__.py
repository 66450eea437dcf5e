"""Synthetic test data and shared assertion helpers."""
