-- uses: items
SELECT response_id, item_no, id AS movement_id FROM items WHERE endpoint = 'queue'
