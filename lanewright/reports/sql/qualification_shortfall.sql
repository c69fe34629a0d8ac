-- uses: scorecard, counted
WITH enough AS (
    SELECT t.user_id, more
    FROM (SELECT user_id, unnest(range(1, 301)) AS more FROM scorecard WHERE NOT qualified) t
    LEFT JOIN counted c ON c.user_id = t.user_id AND recency_rank + more <= 300
    GROUP BY t.user_id, more
    HAVING 10 * (more + count(*) FILTER (tracked)) >= 8 * (more + count(movement_id))
        AND 10 * (more + count(*) FILTER (on_time)) >= 9 * (more + count(movement_id))
)
SELECT
    user_id, load_counter, load_counter - track_counter AS untracked_loads,
    load_counter - ontime_counter AS late_loads, min(more) AS loads_needed
FROM scorecard JOIN enough USING (user_id)
GROUP BY ALL
