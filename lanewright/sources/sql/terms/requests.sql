-- Each toggle that names someone, once.
SELECT DISTINCT
    event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, toggle,
    coalesce(toggle = 'yes', false) AS present
FROM toggles
WHERE user_id <> ''
