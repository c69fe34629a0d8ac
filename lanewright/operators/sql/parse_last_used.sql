-- uses: roster
SELECT
    user_id, reps.last_used, roster.last_used AS last_used_at,
    replace(strftime(last_used_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS written_back
FROM reps JOIN roster USING (user_id)
