-- What each run day sees of each supply, in hindsight and going by what was loaded at the time.
WITH seen AS (
    SELECT hindsight, run, run_date, serial_number, snapshot_id, customer_name,
           row_number() OVER (PARTITION BY hindsight, run, serial_number
                              ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) AS age
    FROM (SELECT *, unnest([true, false]) AS hindsight FROM run_days)
    JOIN snapshots ON coalesce(report_date, DATE '0001-01-01') <= run_date
    WHERE serial_number IS NOT NULL AND (hindsight OR load_date <= run_date)
), supplies AS (
    SELECT hindsight, run, run_date, serial_number, goods_type,
           max(level) FILTER (age = 1) AS level,
           max(customer_name) FILTER (age = 1) AS customer_name,
           arg_min(level, age) AS last_reading
    FROM seen JOIN tracked_cells USING (snapshot_id)
    WHERE tracked_cells.level IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       run = 1 AND EXISTS (SELECT 1 FROM past_delivery_data WHERE serial = serial_number) AS spared,
       lag(run) OVER supply IS NULL AS is_new,
       lag(level) OVER supply AS previous_level,
       coalesce(lag(last_reading) OVER supply BETWEEN 0 AND level::BIGINT - 1, false) AS rose
FROM supplies
WINDOW supply AS (PARTITION BY hindsight, serial_number, goods_type ORDER BY run)
