-- uses: responses
-- The items of all good responses.
SELECT *, item ->> 'id' AS id, item ->> 'status' AS status
FROM (
    SELECT * EXCLUDE (docs), unnest(docs) AS item, generate_subscripts(docs, 1)::INT AS item_no
    FROM responses WHERE reason IS NULL
)
