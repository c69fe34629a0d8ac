-- uses: toggled_roster
SELECT
    user_id, in_office, event_id,
    CASE WHEN is_new THEN 'inserted' WHEN event_id IS NULL THEN 'untouched'
        ELSE 'updated' END AS outcome,
    email, qualified
FROM toggled_roster
