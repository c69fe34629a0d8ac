-- uses: load_items
SELECT
    response_id, item_no, id, item ->> 'dispatcher_user_id' AS dispatcher_user_id, status, stop_no,
    try_cast(stops[stop_no] ->> 'movement_sequence' AS INT) AS movement_sequence,
    stops[stop_no] ->> 'sched_arrive_early' AS sched_arrive_early,
    stops[stop_no] ->> 'sched_arrive_late' AS sched_arrive_late,
    stops[stop_no] ->> 'actual_arrival' AS actual_arrival,
    stops[stop_no] ->> 'location_id' AS location_id
FROM (
    SELECT *, unnest(if(stop_count = 0, [NULL], generate_series(1, stop_count)))::INT AS stop_no
    FROM load_items
)
