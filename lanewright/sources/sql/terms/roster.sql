-- The stored reps with typed values and the percentages of the report.
SELECT
    * EXCLUDE (qualified, last_used),
    coalesce(qualified = 'true', false) AS qualified,
    CASE WHEN regexp_full_match(last_used, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(last_used AS TIMESTAMP) END AS last_used,
    100 * track_counter // nullif(load_counter, 0) AS tracking,
    100 * ontime_counter // nullif(load_counter, 0) AS ontime,
    coalesce(tracking >= 80 AND ontime >= 90, false) AS check_passed
FROM reps
