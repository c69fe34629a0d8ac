-- uses: deliveries
SELECT
    first_stop.location_id AS origin_id, final_stop.location_id AS destination_id,
    count(*) AS loads, count(*) FILTER (NOT on_time) AS late_loads,
    list_sort(list(delay_seconds))[ceil(0.5 * count(*))::BIGINT] AS median_delay_seconds,
    list_sort(list(delay_seconds))[ceil(0.9 * count(*))::BIGINT] AS p90_delay_seconds
FROM deliveries
WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL
GROUP BY ALL
