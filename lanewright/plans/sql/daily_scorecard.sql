-- uses: scorecard
SELECT * FROM scorecard
