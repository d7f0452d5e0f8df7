"""Checks on the published tables and audits of the raw sources."""
