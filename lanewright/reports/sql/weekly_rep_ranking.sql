-- uses: outcomes
WITH weekly AS (
    SELECT
        user_id, date_trunc('week', arrival)::DATE AS week_start, count(*) AS loads,
        100 * count(*) FILTER (tracked) // count(*) AS tracking,
        100 * count(*) FILTER (on_time) // count(*) AS ontime
    FROM outcomes WHERE user_id IN (SELECT user_id FROM reps)
    GROUP BY ALL
)
SELECT
    w.*,
    rank() OVER (
        PARTITION BY w.week_start ORDER BY w.ontime DESC, w.tracking DESC, w.loads DESC
    ) AS week_rank,
    w.ontime - earlier.ontime AS ontime_change
FROM weekly w
LEFT JOIN weekly earlier ON earlier.user_id = w.user_id AND earlier.week_start = w.week_start - 7
