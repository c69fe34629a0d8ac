-- uses: scorecard, requests, roster, queue
WITH toggled AS (
    FROM requests WHERE ts > '2024-01-31 12:00' AND ts <= '2024-01-31 14:00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
), afternoon AS (
    SELECT
        user_id, if(event_id IS NULL, s.in_office, toggle) AS in_office,
        coalesce(s.qualified, false) AS qualified,
        100 * s.track_counter // nullif(s.load_counter, 0) AS tracking,
        100 * s.ontime_counter // nullif(s.load_counter, 0) AS ontime,
        last_used
    FROM scorecard s JOIN roster USING (user_id) FULL JOIN toggled USING (user_id)
), ranked AS (
    SELECT user_id, row_number() OVER (ORDER BY last_used NULLS FIRST, user_id) AS load_rank
    FROM afternoon WHERE qualified AND in_office = 'yes'
)
SELECT
    user_id, in_office, qualified, tracking, ontime,
    coalesce(tracking >= 80 AND ontime >= 90, false) AS check_passed,
    coalesce(TIMESTAMP '2024-01-31 14:00' + to_microseconds(load_rank), last_used) AS last_used,
    movement_id
FROM afternoon LEFT JOIN (FROM ranked JOIN queue USING (load_rank)) USING (user_id)
