-- uses: changes
SELECT
    change_id, movement_id, to_user_id AS user_id, row_number() OVER in_order AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    coalesce(from_user_id <> lag(to_user_id) OVER in_order, false) AS chain_broken
FROM changes
WHERE accepted
WINDOW in_order AS (PARTITION BY movement_id ORDER BY changed_at, change_id)
