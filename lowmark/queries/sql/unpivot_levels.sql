SELECT snapshot_id, serial_number, goods_type, level
FROM consumable_levels JOIN tracked_cells USING (snapshot_id)
