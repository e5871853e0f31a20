"""Jobs that write to the warehouse: full rebuilds, incremental refreshes and backfills."""
