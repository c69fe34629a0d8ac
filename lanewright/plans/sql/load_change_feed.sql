-- uses: instants
WITH versions AS (
    SELECT
        m.*, came.instant AS arrival,
        CASE WHEN status = 'D' AND came.instant <= due.instant + INTERVAL 1 HOUR THEN 'on_time'
            WHEN status = 'D' AND came.instant > due.instant THEN 'late'
            ELSE 'not_delivered' END AS outcome,
        row_number() OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST, update_id) AS number
    FROM (
        SELECT DISTINCT *, list_filter(stops, lambda s: s.movement_sequence = len(stops))[-1] AS s
        FROM (FROM movements UNION ALL BY NAME FROM movement_updates WHERE status_code // 100 = 2)
    ) m
    LEFT JOIN instants due ON due.text = coalesce(s.sched_arrive_late, s.sched_arrive_early)
    LEFT JOIN instants came ON came.text = s.actual_arrival
)
SELECT
    n.update_id, n.id AS movement_id,
    CASE WHEN o.id IS NOT NULL THEN concat_ws(',',
        if(o.dispatcher_user_id IS DISTINCT FROM n.dispatcher_user_id, 'dispatcher_user_id', NULL),
        if(o.status IS DISTINCT FROM n.status, 'status', NULL),
        if(o.stops IS DISTINCT FROM n.stops, 'stops', NULL),
        if(o.booked_at IS DISTINCT FROM n.booked_at, 'booked_at', NULL),
        if(o.carrier_id IS DISTINCT FROM n.carrier_id, 'carrier_id', NULL),
        if(o.distance_miles IS DISTINCT FROM n.distance_miles, 'distance_miles', NULL),
        if(o.remarks IS DISTINCT FROM n.remarks, 'remarks', NULL)) END AS changed_fields,
    o.dispatcher_user_id AS old_user_id, n.dispatcher_user_id AS new_user_id,
    o.outcome AS old_outcome, n.outcome AS new_outcome,
    date_diff('second', o.arrival, n.arrival) AS arrival_shift_seconds
FROM versions n LEFT JOIN versions o ON o.id = n.id AND o.number = n.number - 1
WHERE n.update_id IS NOT NULL
