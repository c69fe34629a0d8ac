-- Each roster write once, with why it is invalid, if so.
SELECT DISTINCT put_id, put_at, doc, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN json_type(doc, '$.user_id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_key'
    WHEN (doc ->> 'user_id') = '' THEN 'missing_key'
END AS reason
FROM (SELECT *, try_cast(item AS JSON) AS doc FROM roster_puts)
