-- uses: items, item_instants
-- The items that are loads with an id, with the times of their final stop.
SELECT
    i.*, due.instant AS appointment, came.instant AS arrival,
    row_number() OVER (PARTITION BY response_id, id ORDER BY item_no) = 1 AS is_first
FROM (
    SELECT
        *, item -> '$.stops[*]' AS stops, len(stops)::INT AS stop_count,
        list_filter(stops,
            lambda s: (s ->> 'movement_sequence') = len(stops)::TEXT)[-1] AS final_stop
    FROM items
    WHERE endpoint IN ('search', 'queue', 'movement') AND id IS NOT NULL
) i
LEFT JOIN item_instants due
    ON due.text = coalesce(final_stop ->> 'sched_arrive_late', final_stop ->> 'sched_arrive_early')
LEFT JOIN item_instants came ON came.text = (final_stop ->> 'actual_arrival')
