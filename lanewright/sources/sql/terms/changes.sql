-- Each reassignment once.
SELECT DISTINCT
    * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at),
    coalesce(status_code BETWEEN 200 AND 299, false) AS accepted
FROM reassignments
