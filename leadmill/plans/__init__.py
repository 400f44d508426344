"""Jobs that write to the warehouse: load, refresh, repair and compaction."""
