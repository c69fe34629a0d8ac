-- uses: loads
SELECT
    user_id, list_no, movement_id, id IS NOT NULL AS found, status, dispatcher_user_id, arrival,
    coalesce(dispatcher_user_id = user_id, false) AS still_owned
FROM (
    SELECT user_id, generate_subscripts(movements, 1)::INT AS list_no,
        unnest(movements) AS movement_id
    FROM reps
)
LEFT JOIN loads ON id = movement_id
