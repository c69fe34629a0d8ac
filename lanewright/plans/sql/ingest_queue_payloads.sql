-- uses: polled
SELECT
    id AS movement_id, row_number() OVER (ORDER BY min(place)) AS queue_position,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT response_id) AS sightings, last(status ORDER BY place) AS status
FROM polled
GROUP BY id
