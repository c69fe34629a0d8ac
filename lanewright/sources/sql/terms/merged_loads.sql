-- uses: instants
-- Each load in the version in force after all accepted updates.
SELECT m.*, due.instant AS appointment, came.instant AS arrival
FROM (
    SELECT *, list_filter(stops, lambda s: s.movement_sequence = len(stops))[-1] AS final_stop
    FROM (FROM movements UNION ALL BY NAME FROM movement_updates
        WHERE status_code BETWEEN 200 AND 299)
    QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
) m
LEFT JOIN instants due
    ON due.text = coalesce(final_stop.sched_arrive_late, final_stop.sched_arrive_early)
LEFT JOIN instants came ON came.text = final_stop.actual_arrival
