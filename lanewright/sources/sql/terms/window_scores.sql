-- uses: outcomes
-- Each rep's scores in every 14-day window that ends at noon and holds a delivery.
SELECT
    user_id, window_end,
    count(*) AS load_counter,
    count(*) FILTER (tracked) AS track_counter,
    count(*) FILTER (on_time) AS ontime_counter,
    10 * track_counter >= 8 * load_counter AND 10 * ontime_counter >= 9 * load_counter AS qualified
FROM (
    SELECT *, arrival::DATE + INTERVAL 12 HOUR + to_days(days::INT) AS window_end
    FROM outcomes, unnest(range(16)) AS later(days)
    WHERE arrival > window_end - INTERVAL 14 DAY AND arrival <= window_end
    QUALIFY row_number() OVER (PARTITION BY user_id, window_end ORDER BY recency_rank) <= 300
)
WHERE user_id IN (SELECT user_id FROM reps)
GROUP BY user_id, window_end
