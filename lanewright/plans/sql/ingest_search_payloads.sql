-- uses: load_items
SELECT
    request_key AS user_id, id AS movement_id, response_id, item_no, status, stop_count,
    appointment, arrival
FROM load_items
WHERE endpoint = 'search' AND is_latest AND is_first
