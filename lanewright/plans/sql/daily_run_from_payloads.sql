-- uses: fetched_scores, roster
WITH saved AS (
    SELECT
        user_id, s.user_id IS NOT NULL AS scored,
        coalesce(s.load_counter, r.load_counter) AS load_counter,
        coalesce(s.track_counter, r.track_counter) AS track_counter,
        coalesce(s.ontime_counter, r.ontime_counter) AS ontime_counter,
        coalesce(s.qualified, r.qualified) AS qualified,
        coalesce(array_to_string(coalesce(s.movements, r.movements), ','), '') AS movement_ids,
        if(list_contains(work_days, 'Wednesday'), 'yes', 'no') AS in_office
    FROM roster r LEFT JOIN fetched_scores s USING (user_id)
)
SELECT *, CASE WHEN scored AND qualified
    THEN row_number() OVER (PARTITION BY scored AND qualified ORDER BY user_id) END AS digest_place
FROM saved
