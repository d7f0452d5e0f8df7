"""Tillhouse: PySpark jobs that build the analytics warehouse of an online shop."""
