"""Structured Streaming jobs over the raw tables.

Some rows arrive weeks late, so no job uses a watermark: results are independent of arrival order and micro-batch
boundaries. State is stored in RocksDB, so it can exceed available memory. A job restarted with the same ``target``
resumes from its checkpoint.
"""
