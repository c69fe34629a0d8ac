-- uses: queue, rotation
SELECT
    movement_id, load_rank, user_id, ceil(load_rank / reps)::BIGINT AS round_no,
    if(reps > 0, TIMESTAMP '2024-01-31 12:00' + to_microseconds(load_rank), NULL) AS assigned_at
FROM (SELECT *, (SELECT max(rep_rank) FROM rotation) AS reps FROM queue)
LEFT JOIN rotation ON rep_rank = (load_rank - 1) % reps + 1
