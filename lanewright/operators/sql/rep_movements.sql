-- uses: counted
SELECT user_id, movement_id FROM reps LEFT JOIN counted USING (user_id)
