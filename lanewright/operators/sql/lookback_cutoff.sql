-- uses: deliveries
SELECT
    movement_id, arrival,
    arrival > '2024-01-17 12:00' AS recent_utc, arrival > '2024-01-17 18:00' AS recent_central
FROM deliveries
