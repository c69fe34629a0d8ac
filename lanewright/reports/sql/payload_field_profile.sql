-- uses: items
WITH RECURSIVE visited AS (
    SELECT endpoint, response_id, NULL::TEXT AS field_path, item AS value FROM items
    UNION ALL
    SELECT
        endpoint, response_id,
        if(json_type(value) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, key)), child
    FROM (
        SELECT
            *, unnest(json_keys(value)) AS key,
            unnest(list_concat(value -> '$.*', value -> '$[*]')) AS child
        FROM visited
    )
)
SELECT
    endpoint, field_path,
    CASE
        WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(value))
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT response_id) AS responses
FROM visited
WHERE field_path IS NOT NULL
GROUP BY ALL
