-- uses: deliveries
SELECT movement_id, user_id, arrival FROM deliveries WHERE arrival > '2024-01-17 12:00'
