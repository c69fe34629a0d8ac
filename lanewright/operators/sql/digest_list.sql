SELECT count(*) AS rep_count, coalesce(string_agg(
    '<div>' || user_id.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') || '</div>',
    '' ORDER BY user_id), '') AS rep_list
FROM reps
WHERE qualified = 'true'
