-- uses: scorecard, outcomes
SELECT
    user_id, load_counter AS loads_utc, count(movement_id) AS loads_central,
    qualified AS qualified_utc,
    loads_central > 0 AND 10 * count(*) FILTER (tracked) >= 8 * loads_central
        AND 10 * count(*) FILTER (on_time) >= 9 * loads_central AS qualified_central,
    qualified_utc <> qualified_central AS flipped
FROM scorecard
LEFT JOIN (FROM outcomes WHERE arrival > '2024-01-17 18:00' AND recency_rank <= 300) USING (user_id)
GROUP BY user_id, load_counter, qualified
