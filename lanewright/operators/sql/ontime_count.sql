-- uses: scorecard
SELECT user_id, ontime_counter FROM scorecard
