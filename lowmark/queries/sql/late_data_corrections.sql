WITH both_views AS (
    SELECT run_date, serial_number, goods_type,
           bool_or(hindsight AND flag AND counter = 0) AS deserved,
           bool_or(NOT hindsight AND flag AND counter = 0) AS issued,
           max(level) FILTER (NOT hindsight) AS known_level,
           max(level) FILTER (hindsight) AS hindsight_level
    FROM replayed_states
    GROUP BY ALL
)
SELECT run_date, serial_number, goods_type, if(deserved, 'missed', 'spurious') AS correction,
       known_level, hindsight_level
FROM both_views
WHERE deserved <> issued
