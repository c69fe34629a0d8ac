-- uses: scorecard
SELECT user_id, track_counter FROM scorecard
