"""Load delivered snapshots into the staging table and quarantine invalid input."""
