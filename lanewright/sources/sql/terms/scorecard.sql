-- uses: counted
-- Every rep's scores and refreshed office status in that run.
SELECT
    user_id,
    count(movement_id) AS load_counter,
    count(*) FILTER (tracked) AS track_counter,
    count(*) FILTER (on_time) AS ontime_counter,
    load_counter > 0 AND 10 * track_counter >= 8 * load_counter
        AND 10 * ontime_counter >= 9 * load_counter AS qualified,
    coalesce(string_agg(movement_id, ',' ORDER BY recency_rank), '') AS movement_ids,
    if(list_contains(any_value(work_days), 'Wednesday'), 'yes', 'no') AS in_office
FROM (SELECT user_id, work_days FROM reps) LEFT JOIN counted USING (user_id)
GROUP BY user_id
