-- uses: loads
WITH spans AS (
    SELECT dispatcher_user_id AS user_id, booked_at, coalesce(arrival, 'infinity') AS until
    FROM loads
    WHERE status IS DISTINCT FROM 'V' AND (arrival IS NOT NULL OR status IS DISTINCT FROM 'D')
), levels AS (
    SELECT m.user_id, moment, count(*) AS level
    FROM (SELECT DISTINCT user_id, booked_at AS moment FROM spans) m
    JOIN spans s ON s.user_id = m.user_id AND booked_at <= moment AND moment < until
    GROUP BY ALL
)
SELECT user_id, coalesce(level, 0) AS peak_loads, moment AS peak_at, (
    SELECT count(*) FROM spans s
    WHERE s.user_id = reps.user_id AND booked_at <= '2024-01-31 12:00'
        AND until > '2024-01-31 12:00'
) AS open_now
FROM reps LEFT JOIN levels USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY level DESC, moment) = 1
