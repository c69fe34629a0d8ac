-- uses: calls
-- Call-ins with a time and a real position, and the microseconds since the load's previous one.
SELECT *, epoch_us(called_at) - epoch_us(lag(called_at) OVER in_order) AS gap
FROM calls
WHERE called_at IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND latitude <> 0 AND longitude <> 0
WINDOW in_order AS (PARTITION BY movement_id ORDER BY called_at, callin_seq)
