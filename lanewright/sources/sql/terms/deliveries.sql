-- uses: loads
-- Delivered loads with a readable appointment and arrival.
SELECT
    id AS movement_id, dispatcher_user_id AS user_id, carrier_id, first_stop, final_stop,
    appointment, arrival,
    date_diff('second', appointment, arrival) AS delay_seconds,
    delay_seconds <= 3600 AS on_time
FROM loads
WHERE status = 'D' AND appointment IS NOT NULL AND arrival IS NOT NULL
