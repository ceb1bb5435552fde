-- The tracked cells of each device's latest snapshot as of the run date.
SELECT * FROM current_snapshots JOIN tracked_cells USING (snapshot_id)
