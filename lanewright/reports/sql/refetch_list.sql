-- uses: responses, fetched_counted
SELECT
    endpoint, request_key, count(response_id) AS attempts, max(fetched_at) AS last_fetched_at,
    last(status_code ORDER BY fetched_at, response_id) AS last_status_code
FROM (
    SELECT 'search' AS endpoint, user_id AS request_key FROM reps
    UNION
    SELECT 'callins', movement_id FROM fetched_counted
)
LEFT JOIN responses USING (endpoint, request_key)
GROUP BY endpoint, request_key
HAVING count(*) FILTER (is_latest) = 0
