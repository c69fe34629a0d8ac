-- uses: outcomes, calls
SELECT
    movement_id, user_id AS dispatcher_user_id, first_run,
    coalesce(
        arg_max(c.latitude, callin_seq)
            FILTER (received_at <= first_run AND c.latitude IS NOT NULL) <> 0
        AND arg_max(c.longitude, callin_seq)
            FILTER (received_at <= first_run AND c.latitude + c.longitude IS NOT NULL) <> 0,
        false
    ) AS tracked_then,
    tracked AS tracked_now, count(*) FILTER (received_at > first_run) AS late_callins
FROM (
    SELECT *, arrival::DATE + to_hours(if(arrival::TIME <= '12:00', 12, 36)) AS first_run
        FROM outcomes
)
JOIN calls c USING (movement_id)
GROUP BY movement_id, user_id, first_run, tracked
HAVING tracked_then <> tracked_now
