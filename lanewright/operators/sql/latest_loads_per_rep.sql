-- uses: outcomes
SELECT user_id, recency_rank::INT AS recency_rank, movement_id, arrival
FROM outcomes
WHERE recency_rank <= 300
