-- uses: scorecard, roster, counted
SELECT
    user_id, if(s.qualified, 'gained', 'lost') AS direction,
    CASE
        WHEN s.qualified THEN NULL
        WHEN s.load_counter = 0 THEN 'no_loads'
        WHEN 10 * s.ontime_counter >= 9 * s.load_counter THEN 'tracking'
        WHEN 10 * s.track_counter >= 8 * s.load_counter THEN 'punctuality'
        ELSE 'both'
    END AS cause,
    s.load_counter - coalesce(kept, 0) AS loads_added,
    coalesce(list_unique(r.movements), 0)::BIGINT - coalesce(kept, 0) AS loads_dropped
FROM scorecard s
JOIN roster r USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS kept FROM counted JOIN reps USING (user_id)
    WHERE list_contains(movements, movement_id) GROUP BY user_id
) USING (user_id)
WHERE s.qualified <> r.qualified
