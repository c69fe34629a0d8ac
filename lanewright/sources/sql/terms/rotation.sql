-- uses: roster
-- The eligible reps, least recently used first.
SELECT user_id, last_used, row_number() OVER (ORDER BY last_used NULLS FIRST, user_id) AS rep_rank
FROM roster
WHERE qualified AND in_office = 'yes'
