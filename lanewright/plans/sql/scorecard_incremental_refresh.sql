-- uses: merged_scores, scorecard
SELECT
    m.* EXCLUDE (cutoff), s.qualified AS previous_qualified,
    m.load_counter <> s.load_counter OR m.track_counter <> s.track_counter
        OR m.ontime_counter <> s.ontime_counter AS changed
FROM merged_scores m JOIN scorecard s USING (user_id)
WHERE cutoff = '2024-01-18 12:00'
