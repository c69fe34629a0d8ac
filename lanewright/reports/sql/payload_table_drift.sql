-- uses: load_items, loads
SELECT movement_id, response_id, finding
FROM (
    SELECT id AS movement_id, response_id, unnest(if(l.id IS NULL, ['missing'], [
        if((item ->> 'dispatcher_user_id') IS DISTINCT FROM dispatcher_user_id,
            'dispatcher_user_id', NULL),
        if(i.status IS DISTINCT FROM l.status, 'status', NULL),
        if(i.appointment IS DISTINCT FROM l.appointment, 'appointment', NULL),
        if(i.arrival IS DISTINCT FROM l.arrival, 'arrival', NULL)
    ])) AS finding
    FROM (
        FROM load_items QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, item_no DESC
        )
    ) i
    LEFT JOIN loads l USING (id)
)
WHERE finding IS NOT NULL
