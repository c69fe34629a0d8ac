-- uses: outcomes
SELECT
    movement_id, user_id AS dispatcher_user_id, appointment, arrival, delay_seconds, on_time,
    latitude, longitude, tracked
FROM outcomes
