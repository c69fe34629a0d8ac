-- uses: merged_loads, positions
-- Every rep's scores over the merged loads, for today's cutoff and tomorrow's.
SELECT
    user_id, cutoff,
    count(id) AS load_counter,
    count(*) FILTER (tracked) AS track_counter,
    count(*) FILTER (arrival <= appointment + INTERVAL 1 HOUR) AS ontime_counter,
    load_counter > 0 AND 10 * track_counter >= 8 * load_counter
        AND 10 * ontime_counter >= 9 * load_counter AS qualified
FROM (SELECT user_id, unnest(['2024-01-17 12:00', '2024-01-18 12:00'])::TIMESTAMP AS cutoff
    FROM reps)
LEFT JOIN (
    SELECT * FROM merged_loads LEFT JOIN positions ON id = movement_id
    WHERE status = 'D' AND appointment IS NOT NULL AND arrival IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dispatcher_user_id ORDER BY arrival DESC, id) <= 300
) ON dispatcher_user_id = user_id AND arrival > cutoff
GROUP BY user_id, cutoff
