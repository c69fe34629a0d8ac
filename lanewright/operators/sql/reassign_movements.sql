-- uses: loads, noon_cycle
SELECT
    id, user_id AS dispatcher_user_id, status, booked_at, carrier_id, distance_miles, remarks,
    coalesce(len(stops), 0)::INT AS stop_count
FROM loads JOIN noon_cycle ON id = movement_id
WHERE user_id IS NOT NULL
