-- Every readable compact time in the loads and their updates.
SELECT DISTINCT
    text,
    try_strptime(replace(text, 'Z', '+0000'), '%Y%m%d%H%M%S%z') AT TIME ZONE 'UTC' AS instant
FROM (SELECT unnest(stops) AS s FROM movements UNION ALL SELECT unnest(stops)
    FROM movement_updates),
    unnest([s.sched_arrive_early, s.sched_arrive_late, s.actual_arrival]) AS times(text)
WHERE regexp_full_match(text, '\d{14}(Z|[+-](0\d|1[0-7]):?[0-5]\d|[+-]18:?00)')
