-- uses: items
-- The items with an id in the queue polls, numbered in the order in which they came.
SELECT *, row_number() OVER (ORDER BY fetched_at, response_id, item_no) AS place
FROM items
WHERE endpoint = 'queue' AND id IS NOT NULL
