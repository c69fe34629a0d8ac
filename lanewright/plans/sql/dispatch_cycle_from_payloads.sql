-- uses: polled, queue, rotation
SELECT movement_id, response_id, load_rank, user_id
FROM (
    SELECT
        id AS movement_id, arg_min(response_id, place) AS response_id,
        row_number() OVER (ORDER BY min(place)) AS load_rank
    FROM polled WHERE id IN (SELECT movement_id FROM queue)
    GROUP BY id
)
LEFT JOIN rotation ON load_rank = rep_rank
