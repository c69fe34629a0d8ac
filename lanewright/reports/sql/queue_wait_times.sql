-- uses: loads, dispatched
SELECT
    dispatched_at::DATE AS dispatch_date, count(*) AS loads,
    count(*) FILTER (wait <= 300) AS within_one_cycle,
    list_sort(list(wait))[ceil(0.5 * count(*))::BIGINT] AS median_wait_seconds,
    list_sort(list(wait))[ceil(0.95 * count(*))::BIGINT] AS p95_wait_seconds,
    max(wait) AS max_wait_seconds
FROM (
    SELECT min(changed_at) AS dispatched_at,
        (epoch_us(dispatched_at) - epoch_us(booked_at)) // 1000000 AS wait
    FROM loads JOIN dispatched ON id = movement_id
    GROUP BY id, booked_at HAVING dispatched_at >= booked_at
)
GROUP BY dispatch_date
