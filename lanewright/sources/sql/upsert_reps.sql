-- uses: put_roster
SELECT user_id, email, in_office, qualified, load_counter, track_counter, ontime_counter
FROM put_roster
