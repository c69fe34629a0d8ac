-- uses: roster
SELECT
    user_id, email, manager_email, in_office, qualified, load_counter, track_counter,
    ontime_counter, last_used
FROM roster
