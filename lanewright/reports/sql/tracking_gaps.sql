-- uses: fixes
SELECT
    movement_id, count(*) AS fixes, min(called_at) AS first_at, max(called_at) AS last_at,
    max(gap) // 1000000 AS longest_gap_seconds, count(*) FILTER (gap > 14400000000) AS long_gaps
FROM fixes
GROUP BY movement_id
