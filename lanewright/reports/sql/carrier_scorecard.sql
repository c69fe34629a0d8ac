-- uses: counted, scorecard
WITH held_back AS (
    SELECT used.carrier_id, used.user_id
    FROM (SELECT DISTINCT user_id, carrier_id FROM counted JOIN scorecard USING (user_id)
        WHERE NOT qualified) used
    JOIN counted rest ON rest.user_id = used.user_id AND rest.carrier_id IS DISTINCT
        FROM used.carrier_id
    GROUP BY ALL
    HAVING 10 * count(*) FILTER (tracked) >= 8 * count(*) AND 10 * count(*)
        FILTER (on_time) >= 9 * count(*)
)
SELECT
    carrier_id, count(*) AS loads,
    count(*) FILTER (tracked) AS tracked_loads, count(*) FILTER (on_time) AS ontime_loads,
    count(DISTINCT user_id) AS rep_count,
    10 * tracked_loads >= 8 * loads AND 10 * ontime_loads >= 9 * loads AS meets_standard,
    count(DISTINCT held_back.user_id) AS reps_held_back
FROM counted LEFT JOIN held_back USING (carrier_id, user_id)
WHERE carrier_id IS NOT NULL
GROUP BY carrier_id
