-- uses: merged_loads
SELECT
    id, update_id,
    CASE
        WHEN id NOT IN (SELECT id FROM movements) THEN 'inserted'
        WHEN update_id IS NOT NULL THEN 'replaced'
        ELSE 'untouched'
    END AS outcome,
    dispatcher_user_id, status, carrier_id, coalesce(len(stops), 0)::INT AS stop_count, arrival
FROM merged_loads
