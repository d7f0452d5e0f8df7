"""Declared schemas, readers and file ingestion for the raw tables."""
