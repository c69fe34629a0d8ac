-- uses: items, item_instants
-- The items that are call-ins.
SELECT
    request_key AS movement_id, item_no::BIGINT AS callin_seq,
    degrees[1] AS latitude, degrees[2] AS longitude,
    instant AS called_at, item ->> 'channel' AS channel, response_id, is_latest
FROM (
    SELECT *, list_transform(json_extract(item, ['latitude', 'longitude']), lambda v: CASE
        WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR regexp_full_match(v ->> '$', '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(v ->> '$' AS DOUBLE) END) AS degrees
    FROM items WHERE endpoint = 'callins'
)
LEFT JOIN item_instants ON text = (item ->> 'called_at')
