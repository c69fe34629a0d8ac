-- uses: loads, instants
-- Each stop with its place in the list and its three times.
SELECT id, stop_no, stop_count, s.*, e.instant AS early, l.instant AS late, a.instant AS arrival
FROM (
    SELECT id, len(stops) AS stop_count, unnest(stops) AS s,
        generate_subscripts(stops, 1)::INT AS stop_no
    FROM loads
)
LEFT JOIN instants e ON e.text = s.sched_arrive_early
LEFT JOIN instants l ON l.text = s.sched_arrive_late
LEFT JOIN instants a ON a.text = s.actual_arrival
