-- The distinct dates of the schedule, numbered from 1.
SELECT run_date, row_number() OVER (ORDER BY run_date) AS run
FROM (SELECT DISTINCT run_date FROM run_schedule)
