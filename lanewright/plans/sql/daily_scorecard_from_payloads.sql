-- uses: fetched_scores
SELECT user_id, s.user_id IS NOT NULL AS scored, s.* EXCLUDE (user_id, movements)
FROM reps LEFT JOIN fetched_scores s USING (user_id)
