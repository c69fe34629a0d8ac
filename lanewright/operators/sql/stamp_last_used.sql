-- uses: noon_cycle
SELECT user_id, replace(strftime(assigned_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_used
FROM noon_cycle
WHERE user_id IS NOT NULL
