-- uses: loads, positions
SELECT
    id AS movement_id, dispatcher_user_id, manager_email,
    date_diff('second', appointment, TIMESTAMP '2024-01-31 12:00') AS overdue_seconds,
    latitude, longitude, last_called_at
FROM loads
LEFT JOIN positions ON id = movement_id
LEFT JOIN reps ON user_id = dispatcher_user_id
WHERE coalesce(status, '') NOT IN ('D', 'V') AND arrival IS NULL
    AND appointment < '2024-01-31 11:00'
