"""Data sources and storage: folders, databases, text exports and persisted tables."""
