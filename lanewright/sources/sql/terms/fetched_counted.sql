-- uses: load_items
-- The loads that count for a rep by their latest good search response.
SELECT request_key AS user_id, id AS movement_id, arrival,
    arrival <= appointment + INTERVAL 1 HOUR AS on_time
FROM load_items
WHERE endpoint = 'search' AND is_latest AND is_first AND request_key IN (SELECT user_id FROM reps)
    AND status = 'D' AND appointment IS NOT NULL AND arrival > '2024-01-17 12:00'
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY arrival DESC, id) <= 300
