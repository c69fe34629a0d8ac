-- uses: instants
-- Each load once, with its first and final stop and the times of the final one.
SELECT
    m.* REPLACE (booked_at AT TIME ZONE 'UTC' AS booked_at),
    due.instant AS appointment,
    came.instant AS arrival
FROM (
    SELECT DISTINCT ON (id)
        *,
        list_filter(stops, lambda s: s.movement_sequence = 1)[-1] AS first_stop,
        list_filter(stops, lambda s: s.movement_sequence = len(stops))[-1] AS final_stop
    FROM movements
) m
LEFT JOIN instants due
    ON due.text = coalesce(final_stop.sched_arrive_late, final_stop.sched_arrive_early)
LEFT JOIN instants came ON came.text = final_stop.actual_arrival
