"""Warehouse storage: stage, detail store, marts and audit log, each with its own write strategy."""
