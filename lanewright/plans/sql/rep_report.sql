-- uses: roster
SELECT
    user_id, in_office, load_counter, track_counter, ontime_counter, qualified, last_used,
    tracking, ontime, check_passed
FROM roster
