-- uses: window_scores
-- Every rep's scores in each daily run of January 2024.
SELECT
    user_id, window_end::DATE AS run_date,
    coalesce(load_counter, 0) AS load_counter,
    coalesce(track_counter, 0) AS track_counter,
    coalesce(ontime_counter, 0) AS ontime_counter,
    coalesce(qualified, false) AS qualified
FROM (
    SELECT user_id, TIMESTAMP '2024-01-01 12:00' + to_days(unnest(range(31))::INT) AS window_end
    FROM reps
)
LEFT JOIN window_scores USING (user_id, window_end)
