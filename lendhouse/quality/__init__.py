"""Data quality: reject reports, constraint violations, and issues that validation rules do not catch."""
