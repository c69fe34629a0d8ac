-- uses: counted, calls
SELECT
    user_id,
    CASE
        WHEN movement_id NOT IN (SELECT movement_id FROM calls) THEN 'no_callins'
        WHEN movement_id NOT IN (SELECT movement_id FROM calls
            WHERE latitude + longitude IS NOT NULL)
            THEN 'no_pair'
        WHEN movement_id IN (SELECT movement_id FROM calls WHERE latitude <> 0 AND longitude <> 0)
            THEN 'erased'
        ELSE 'only_zeros'
    END AS cause,
    count(*) AS loads, arg_min(movement_id, recency_rank) AS latest_movement_id
FROM counted
WHERE NOT tracked
GROUP BY user_id, cause
