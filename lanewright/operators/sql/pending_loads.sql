-- uses: loads
SELECT id, status, booked_at FROM loads WHERE dispatcher_user_id = 'unassigned' AND status <> 'V'
