-- uses: changes
WITH RECURSIVE links AS (
    SELECT from_user_id AS giver, to_user_id AS taker FROM changes
    WHERE accepted AND giver <> taker AND 'unassigned' NOT IN (giver, taker)
        AND giver IN (SELECT user_id FROM reps) AND taker IN (SELECT user_id FROM reps)
), reached AS (
    SELECT user_id, user_id AS other FROM reps
    UNION
    SELECT user_id, taker
    FROM reached JOIN (FROM links UNION SELECT taker, giver FROM links) ON giver = other
), members AS (
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
)
SELECT m.*, (
    SELECT count(*) FROM links JOIN members g ON giver = g.user_id WHERE g.group_id = m.group_id
) AS group_handovers
FROM members m
