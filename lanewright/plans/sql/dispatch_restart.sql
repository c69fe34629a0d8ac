-- uses: queue, rotation
-- Each step holds the rotation before a cycle and the number of loads given out until then.
WITH RECURSIVE steps AS (
    SELECT 1 AS cycle_no, TIMESTAMP '2024-01-31 12:00' AS run_at,
        0::BIGINT AS given, * FROM rotation
    UNION ALL
    SELECT
        cycle_no + 1, run_at + INTERVAL 5 MINUTE, given + count(*) OVER (), user_id, stamp,
        row_number() OVER (ORDER BY stamp NULLS FIRST, user_id)
    FROM (
        SELECT *, if(given + rep_rank <= (SELECT count(*) FROM queue),
            run_at + to_microseconds(rep_rank), last_used) AS stamp
        FROM steps WHERE cycle_no < 3
    )
)
SELECT
    movement_id, cycle_no, user_id, run_at + to_microseconds(rep_rank) AS assigned_at,
    (user_id IS NOT NULL)::BIGINT AS notices
FROM queue LEFT JOIN steps ON load_rank = given + rep_rank
