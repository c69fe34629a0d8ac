-- uses: loads
SELECT id AS movement_id, appointment, final_stop.sched_arrive_late IS NOT NULL AS has_window
    FROM loads
