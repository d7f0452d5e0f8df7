"""Approximate aggregations using fixed-size sketches, built in one pass and merged without shuffling rows."""
