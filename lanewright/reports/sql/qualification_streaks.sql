-- uses: history
SELECT
    user_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*)::INT AS run_count,
    qualified, min(load_counter) AS min_loads, last_date = '2024-01-31' AS ongoing
FROM (
    SELECT *, count(*) FILTER (flips) OVER (PARTITION BY user_id ORDER BY run_date) AS streak
    FROM (
        SELECT *, qualified <> lag(qualified) OVER (PARTITION BY user_id ORDER BY run_date) AS flips
        FROM history
    )
)
GROUP BY user_id, streak, qualified
