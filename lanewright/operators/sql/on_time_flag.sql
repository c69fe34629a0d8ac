-- uses: deliveries
SELECT movement_id, delay_seconds, on_time FROM deliveries
