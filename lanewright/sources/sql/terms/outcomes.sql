-- uses: deliveries, positions
-- Deliveries with their last position, and their place among the dispatcher's, newest first.
SELECT
    deliveries.*, last_seq, latitude, longitude, coalesce(tracked, false) AS tracked,
    row_number() OVER (PARTITION BY user_id ORDER BY arrival DESC, movement_id) AS recency_rank
FROM deliveries LEFT JOIN positions USING (movement_id)
