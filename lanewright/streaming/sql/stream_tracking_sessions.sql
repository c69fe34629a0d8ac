-- uses: fixes
SELECT movement_id, min(called_at) AS started_at, max(called_at) AS last_at, count(*) AS fixes
FROM (
    SELECT *, count(*) FILTER (gap > 14400000000)
        OVER (PARTITION BY movement_id ORDER BY called_at) AS spell
    FROM fixes
)
GROUP BY movement_id, spell
