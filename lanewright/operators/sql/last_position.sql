-- uses: positions, calls
SELECT
    movement_id, last_seq,
    p.latitude, max(callin_seq) FILTER (c.latitude IS NOT NULL) AS latitude_seq,
    p.longitude, max(callin_seq) FILTER (c.latitude + c.longitude IS NOT NULL) AS longitude_seq
FROM positions p JOIN calls c USING (movement_id)
GROUP BY ALL
