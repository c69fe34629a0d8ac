-- uses: fetched_counted, callin_items, responses
-- The scores of everyone who has a good search response.
WITH tracked_loads AS (
    SELECT movement_id FROM callin_items WHERE is_latest AND latitude IS NOT NULL
    GROUP BY movement_id
    HAVING arg_max(latitude, callin_seq) <> 0
        AND arg_max(longitude, callin_seq) FILTER (longitude IS NOT NULL) <> 0
)
SELECT
    request_key AS user_id,
    count(movement_id) AS load_counter,
    count(*) FILTER (movement_id IN (FROM tracked_loads)) AS track_counter,
    count(*) FILTER (on_time) AS ontime_counter,
    load_counter > 0 AND 10 * track_counter >= 8 * load_counter
        AND 10 * ontime_counter >= 9 * load_counter AS qualified,
    list(movement_id ORDER BY arrival DESC, movement_id) AS movements
FROM responses LEFT JOIN fetched_counted ON request_key = user_id
WHERE endpoint = 'search' AND is_latest
GROUP BY request_key
