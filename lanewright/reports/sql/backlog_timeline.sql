-- uses: loads, dispatched, queue
WITH stays AS (
    SELECT booked_at, coalesce(min(changed_at), 'infinity') AS until
    FROM loads LEFT JOIN dispatched ON id = movement_id
    WHERE change_id IS NOT NULL OR id IN (SELECT movement_id FROM queue)
    GROUP BY id, booked_at
)
SELECT tick, count(booked_at) AS waiting_loads, min(booked_at) AS oldest_booked_at
FROM generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-01-31 12:00',
    INTERVAL 5 MINUTE) t(tick)
LEFT JOIN stays ON booked_at <= tick AND tick < until
GROUP BY tick
