-- uses: calls
-- The last position of each load with call-ins.
SELECT *, coalesce(latitude <> 0 AND longitude <> 0, false) AS tracked
FROM (
    SELECT
        movement_id,
        max(callin_seq) AS last_seq,
        arg_max(latitude, callin_seq) FILTER (latitude IS NOT NULL) AS latitude,
        arg_max(longitude, callin_seq) FILTER (latitude + longitude IS NOT NULL) AS longitude,
        max(called_at) AS last_called_at
    FROM calls
    GROUP BY movement_id
)
