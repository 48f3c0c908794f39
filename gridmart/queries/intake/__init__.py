"""Ingestion of daily JSON files: landing, validation, flattening and staging."""
