-- uses: scorecard
SELECT user_id, load_counter FROM scorecard
