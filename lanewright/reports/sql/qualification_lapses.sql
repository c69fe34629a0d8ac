-- uses: scorecard, counted
SELECT
    s.user_id, load_counter, DATE '2024-01-31' + days AS lapse_date,
    count(movement_id) AS loads_left
FROM (SELECT *, unnest(range(1, 400))::INT AS days FROM scorecard WHERE qualified) s
LEFT JOIN counted c
    ON c.user_id = s.user_id AND arrival > TIMESTAMP '2024-01-17 12:00' + to_days(days)
GROUP BY s.user_id, load_counter, days
HAVING loads_left = 0 OR 10 * count(*) FILTER (tracked) < 8 * loads_left
    OR 10 * count(*) FILTER (on_time) < 9 * loads_left
QUALIFY days = min(days) OVER (PARTITION BY s.user_id)
