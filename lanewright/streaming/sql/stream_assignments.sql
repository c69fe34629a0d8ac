-- uses: queue, rotation
-- A cycle has one slot per rep. A load takes the first free slot from the cycle that first sees it.
WITH turns AS (
    SELECT
        movement_id,
        CASE
            WHEN booked_at > '2024-01-31 11:55' THEN 2
            WHEN booked_at > '2024-01-31 11:50' THEN 1
            ELSE 0
        END AS seen_in,
        row_number() OVER (ORDER BY seen_in, movement_id) - 1 AS turn
    FROM queue
), slots AS (
    SELECT *, turn + max(seen_in * reps - turn) OVER (ORDER BY turn) AS slot
    FROM (SELECT *, (SELECT max(rep_rank) FROM rotation) AS reps FROM turns)
)
SELECT movement_id, TIMESTAMP '2024-01-31 11:50' + to_minutes(slot // reps * 5) AS cycle_at, user_id
FROM slots JOIN rotation ON rep_rank = turn % reps + 1
