-- uses: responses, items, load_faults, puts
SELECT 'payloads' AS source_table, response_id::TEXT AS record_key, reason
FROM responses WHERE reason IS NOT NULL
UNION
SELECT 'payloads', response_id || ':' || item_no, 'missing_key'
FROM items WHERE endpoint IN ('search', 'queue', 'movement') AND id IS NULL
UNION
SELECT 'movements', id, reason FROM load_faults WHERE reason IS NOT NULL
UNION
SELECT 'toggles', event_id::TEXT, 'missing_key' FROM toggles WHERE coalesce(user_id, '') = ''
UNION
SELECT 'roster_puts', put_id::TEXT, reason FROM puts WHERE reason IS NOT NULL
