-- uses: requests
SELECT
    user_id, count(*) FILTER (scheduled) AS scheduled_days, count(*)
        FILTER (attended) AS attended_days,
    count(*) FILTER (scheduled AND NOT attended) AS missed_days,
    count(*) FILTER (attended AND NOT scheduled) AS extra_days
FROM (
    SELECT
        user_id, list_contains(work_days, dayname(day)) IS TRUE AS scheduled,
        EXISTS (FROM requests t WHERE t.user_id = reps.user_id AND present
            AND ts::DATE = day) AS attended
    FROM reps, generate_series(DATE '2023-12-18', DATE '2024-01-31', INTERVAL 1 DAY) calendar(day)
)
GROUP BY user_id
