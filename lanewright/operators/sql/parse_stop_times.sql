-- uses: load_stops
SELECT
    id AS movement_id, stop_no, early AS sched_arrive_early, late AS sched_arrive_late,
    arrival AS actual_arrival
FROM load_stops
