"""Shared scalar expressions for parsing raw values and working with money, text and timestamps."""
