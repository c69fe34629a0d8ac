-- uses: requests
WITH states AS (
    SELECT user_id, ts, arg_max(present, event_id) AS present FROM requests GROUP BY ALL
), turns AS (
    FROM states QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id, ts AS started_at, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS ended_at,
    (epoch_us(ended_at) - epoch_us(ts)) // 1000000 AS duration_seconds
FROM turns
QUALIFY present
