-- uses: scorecard
SELECT user_id, movement_ids FROM scorecard
