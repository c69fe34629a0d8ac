-- uses: outcomes
SELECT movement_id, last_seq, latitude, longitude
FROM outcomes
WHERE arrival > '2024-01-17 12:00' AND recency_rank <= 300
