-- uses: puts, requests, roster
WITH writes AS (
    SELECT user_id, 'stored' AS write_kind, NULL AS write_id, NULL AS valid_from, in_office,
        {email: email, manager_email: manager_email, qualified: qualified} AS fields
    FROM roster
    UNION ALL
    SELECT doc ->> 'user_id', 'put', put_id, put_at AT TIME ZONE 'UTC', doc ->> 'inOffice', {
        email: doc ->> 'email', manager_email: doc ->> 'manager_email',
        qualified: (doc -> 'qualified')::VARCHAR = '"true"'}
    FROM puts WHERE reason IS NULL
    UNION ALL
    SELECT user_id, 'toggle', event_id, ts, toggle, NULL FROM requests
)
SELECT
    user_id, count(write_id) OVER so_far AS version_no, write_kind, write_id, valid_from,
    lead(valid_from) OVER so_far AS valid_to,
    (last_value(fields IGNORE NULLS) OVER so_far).email AS email,
    (last_value(fields IGNORE NULLS) OVER so_far).manager_email AS manager_email,
    in_office,
    coalesce((last_value(fields IGNORE NULLS) OVER so_far).qualified, false) AS qualified,
    CASE WHEN write_kind = 'put' AND lag(write_kind) OVER so_far = 'toggle'
        AND in_office IS DISTINCT FROM lag(in_office) OVER so_far
        THEN lag(write_id) OVER so_far END AS undone_event_id
FROM writes
WINDOW so_far AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST, write_kind, write_id)
