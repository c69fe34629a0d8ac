-- uses: requests
-- The stored reps and the ids in the toggles, each with its latest toggle.
SELECT
    user_id, if(event_id IS NULL, in_office, toggle) AS in_office, ts, event_id, email, qualified,
    reps.user_id IS NULL AS is_new
FROM reps FULL JOIN (
    FROM requests QUALIFY row_number()
        OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
) USING (user_id)
