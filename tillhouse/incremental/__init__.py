"""Incrementally maintained tables that always match a full refresh over the data loaded so far."""
