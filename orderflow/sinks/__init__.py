"""Writers for stored tables: full refresh, partition refresh, dated snapshots and versioned swaps."""
