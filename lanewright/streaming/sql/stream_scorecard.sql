-- uses: window_scores
SELECT * FROM window_scores
