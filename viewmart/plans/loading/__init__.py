"""Jobs that merge staged snapshots into the three dimension tables and the fact table."""
