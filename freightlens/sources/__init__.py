"""Sources and sinks: CSV ingest and export, constraints, dataset loads, snapshots."""
