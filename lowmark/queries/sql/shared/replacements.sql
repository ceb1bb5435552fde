-- The days on which a supply got a new cartridge.
SELECT serial_number, goods_type, report_date FROM daily_levels WHERE level - previous_level >= 30
