-- uses: changes
-- The accepted reassignments out of the queue.
SELECT change_id, movement_id, to_user_id AS user_id, changed_at
FROM changes
WHERE accepted AND from_user_id = 'unassigned'
