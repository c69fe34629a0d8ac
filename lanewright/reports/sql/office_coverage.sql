-- uses: requests, roster, dispatched
WITH hours AS (
    FROM generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-01-31 12:00',
        INTERVAL 1 HOUR) t(hour_start)
), spans AS (
    SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY user_id ORDER BY ts, event_id) AS until
    FROM requests JOIN roster USING (user_id)
)
SELECT
    hour_start, count(*) FILTER (present) AS present_reps,
    count(*) FILTER (present AND qualified) AS qualified_present,
    (SELECT count(*) FROM dispatched
        WHERE date_trunc('hour', changed_at) = hour_start) AS dispatches
FROM hours LEFT JOIN spans ON ts <= hour_start AND hour_start < until
GROUP BY hour_start
