-- uses: loads
SELECT id, dispatcher_user_id, status, carrier_id, coalesce(len(stops), 0)::INT AS stop_count
FROM loads
WHERE id IN (SELECT movement_id FROM reassignments)
