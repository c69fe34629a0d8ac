-- uses: deliveries, load_stops
WITH timed AS (
    SELECT
        id AS movement_id, movement_sequence AS origin_sequence, location_id,
        date_diff('second', if(sched_arrive_late IS NULL, early, late),
            arrival) AS origin_delay_seconds
    FROM load_stops WHERE movement_sequence BETWEEN 1 AND stop_count
    QUALIFY row_number() OVER (PARTITION BY id, movement_sequence ORDER BY stop_no DESC) = 1
)
SELECT t.*, delay_seconds AS final_delay_seconds
FROM timed t JOIN deliveries USING (movement_id)
WHERE NOT on_time AND origin_delay_seconds > 3600 AND NOT EXISTS (
    FROM timed later
    WHERE later.movement_id = t.movement_id AND later.origin_sequence > t.origin_sequence
        AND later.origin_delay_seconds <= 3600
)
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY origin_sequence) = 1
