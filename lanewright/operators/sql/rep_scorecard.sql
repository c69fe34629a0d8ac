-- uses: scorecard
SELECT user_id, load_counter, track_counter, ontime_counter, qualified FROM scorecard
