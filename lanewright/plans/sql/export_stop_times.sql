-- uses: load_stops
SELECT
    id AS movement_id, stop_no, movement_sequence,
    strftime(early, '%Y%m%d%H%M%S-0000') AS early_utc,
    strftime(late, '%Y%m%d%H%M%S-0000') AS late_utc,
    strftime(arrival, '%Y%m%d%H%M%S-0000') AS arrival_utc,
    (list_count([sched_arrive_early, sched_arrive_late, actual_arrival])
        - list_count([early, late, arrival]))::INT AS unreadable
FROM load_stops
