-- uses: items
-- Every readable compact time in the items.
SELECT DISTINCT
    text,
    try_strptime(replace(text, 'Z', '+0000'), '%Y%m%d%H%M%S%z') AT TIME ZONE 'UTC' AS instant
FROM (SELECT unnest(list_append(item ->> '$.stops[*].*', item ->> 'called_at')) AS text FROM items)
WHERE regexp_full_match(text, '\d{14}(Z|[+-](0\d|1[0-7]):?[0-5]\d|[+-]18:?00)')
