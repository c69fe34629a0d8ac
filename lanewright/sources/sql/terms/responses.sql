-- Each response with why it is not good, if so, its items, and whether it is the latest good one.
SELECT *, reason IS NULL AND row_number() OVER latest_first = 1 AS is_latest
FROM (
    SELECT
        response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, endpoint,
        request_key, status_code,
        CASE json_type(doc) WHEN 'NULL' THEN [] WHEN 'ARRAY' THEN doc -> '$[*]'
            ELSE [doc] END AS docs,
        CASE
            WHEN status_code IS NULL OR status_code NOT BETWEEN 200 AND 299 THEN 'http_status'
            WHEN len(list_filter(docs, lambda d: json_type(d) IS DISTINCT FROM 'OBJECT')) > 0
                THEN 'bad_json'
        END AS reason
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM payloads)
)
WINDOW latest_first AS (
    PARTITION BY endpoint, request_key, reason ORDER BY fetched_at DESC, response_id DESC
)
