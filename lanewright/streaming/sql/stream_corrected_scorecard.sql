-- uses: merged_scores
SELECT * EXCLUDE (cutoff) FROM merged_scores WHERE cutoff = '2024-01-17 12:00'
