"""Business logic for the six published tables, implemented as DataFrame transformations."""
