-- uses: queue, rotation
SELECT
    user_id, rep_rank AS start_rank,
    row_number() OVER (ORDER BY max(load_rank) NULLS FIRST, rep_rank) AS next_rank,
    count(load_rank) AS loads, count(load_rank) AS notices
FROM rotation
LEFT JOIN (
    SELECT load_rank, (load_rank - 1) % (SELECT max(rep_rank) FROM rotation) + 1 AS rep_rank
        FROM queue
) USING (rep_rank)
GROUP BY user_id, rep_rank
