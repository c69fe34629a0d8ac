-- uses: loads, positions
SELECT id AS movement_id, coalesce(tracked, false) AS tracked
FROM loads LEFT JOIN positions ON id = movement_id
