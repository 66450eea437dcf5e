"""Ingestion of source data from a database or text dumps."""
