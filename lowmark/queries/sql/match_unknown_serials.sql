-- The built-in edit distance counts bytes, so one edit of a code point is spelled out.
WITH serials AS (
    SELECT serial, bool_or(in_fleet) AS in_fleet, count(*) AS lines,
           ltrim(translate(trim(serial, ' '), 'abcdefghijklmnopqrstuvwxyz',
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') AS clean
    FROM (SELECT serial, false AS in_fleet FROM past_delivery_data
          UNION ALL
          SELECT serial_number, true FROM consumable_levels)
    WHERE serial IS NOT NULL
    GROUP BY serial
), near AS (
    SELECT u.serial, (u.clean <> f.clean)::INT AS distance,
           count(*) AS candidates, min(f.serial) AS matched_serial
    FROM serials u
    JOIN serials f ON NOT u.in_fleet AND f.in_fleet AND abs(length(u.clean) - length(f.clean)) <= 1
    WHERE list_bool_or([
        left(u.clean, i) = left(f.clean, i)
        AND (substr(u.clean, i + 2) IN (substr(f.clean, i + 1), substr(f.clean, i + 2))
             OR substr(u.clean, i + 1) = substr(f.clean, i + 2))
        FOR i IN range(length(u.clean) + 1)])
    GROUP BY ALL
)
SELECT serial, lines, distance, coalesce(candidates, 0) AS candidates, matched_serial
FROM serials LEFT JOIN near USING (serial)
WHERE NOT in_fleet
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance) = 1
