"""Skew-tolerant relational operators that keep work distributed when a hot key holds a large share of the rows."""
