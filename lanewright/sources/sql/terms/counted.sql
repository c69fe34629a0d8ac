-- uses: outcomes
-- The loads that count for a rep in the run of 31 January 2024.
SELECT * FROM outcomes
WHERE arrival > '2024-01-17 12:00' AND recency_rank <= 300 AND user_id IN (SELECT user_id FROM reps)
