-- uses: roster, weekdays
SELECT user_id, 'no_email' AS finding FROM reps WHERE coalesce(email, '') = ''
UNION ALL
SELECT user_id, 'no_manager_email' FROM reps WHERE coalesce(manager_email, '') = ''
UNION ALL
SELECT user_id, 'shared_email' FROM reps WHERE email <> '' QUALIFY count(*)
    OVER (PARTITION BY email) > 1
UNION ALL
SELECT user_id, 'no_work_days' FROM reps ANTI JOIN weekdays
    ON list_contains(work_days, weekday_name)
UNION ALL
SELECT user_id, 'odd_in_office' FROM reps WHERE coalesce(in_office, '') NOT IN ('yes', 'no')
UNION ALL
SELECT user_id, 'bad_last_used' FROM reps JOIN roster USING (user_id)
WHERE reps.last_used <> '' AND roster.last_used IS NULL
UNION ALL
SELECT user_id, 'bad_counters' FROM reps
WHERE load_counter + track_counter + ontime_counter IS NULL
    OR least(load_counter, track_counter, ontime_counter) < 0
    OR load_counter > 300 OR greatest(track_counter, ontime_counter) > load_counter
UNION ALL
SELECT user_id, 'flag_mismatch' FROM roster WHERE qualified <> check_passed
