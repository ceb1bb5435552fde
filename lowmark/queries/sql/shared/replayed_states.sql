-- The flag and count that follow from the replayed levels at threshold 30.
WITH flags AS (
    SELECT *, coalesce(level < 30, false) AND NOT spared AS flag FROM replayed_levels
), carried AS (
    SELECT *, lag(flag, 1, false) OVER supply AS previous_flag
    FROM flags
    WINDOW supply AS (PARTITION BY hindsight, serial_number, goods_type ORDER BY run)
), stretches AS (
    SELECT *, count(*) FILTER (rose OR NOT previous_flag)
              OVER (PARTITION BY hindsight, serial_number, goods_type ORDER BY run) AS stretch
    FROM carried
)
SELECT *, row_number() OVER (PARTITION BY hindsight, serial_number, goods_type, stretch
                             ORDER BY run) - 1 AS counter
FROM stretches
