"""Jobs that write to the warehouse: full refresh, backfills, snapshots and extracts."""
