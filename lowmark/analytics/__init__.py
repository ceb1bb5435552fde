"""Read-only reports on fleet status, consumption, shipments and data quality."""
