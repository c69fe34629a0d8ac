-- uses: queue, rotation
-- Each pending load with its rep, if any, in the cycle at noon on 31 January 2024.
SELECT
    movement_id, load_rank, user_id,
    TIMESTAMP '2024-01-31 12:00' + to_microseconds(rep_rank) AS assigned_at
FROM queue LEFT JOIN rotation ON load_rank = rep_rank
