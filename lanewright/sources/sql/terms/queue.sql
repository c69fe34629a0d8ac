-- uses: loads
-- The pending loads, ranked by id.
SELECT id AS movement_id, booked_at, row_number() OVER (ORDER BY id) AS load_rank
FROM loads
WHERE dispatcher_user_id = 'unassigned' AND status <> 'V'
