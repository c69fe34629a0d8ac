-- uses: outcomes, scorecard
WITH policies AS (
    SELECT *, row_number() OVER () AS policy
    FROM unnest([7, 14, 28]) AS a(lookback_days), unnest([0, 30, 60, 120]) AS b(grace_minutes),
        unnest([70, 80, 90]) AS c(min_tracked_pct), unnest([85, 90, 95]) AS d(min_ontime_pct)
), passing AS (
    SELECT policy, qualified
    FROM outcomes
    JOIN scorecard USING (user_id)
    JOIN policies ON arrival > TIMESTAMP '2024-01-31 12:00' - to_days(lookback_days)
    WHERE recency_rank <= 300
    GROUP BY policy, min_tracked_pct, min_ontime_pct, user_id, qualified
    HAVING 100 * count(*) FILTER (tracked) >= min_tracked_pct * count(*)
        AND 100 * count(*) FILTER (delay_seconds <= 60 * grace_minutes) >= min_ontime_pct * count(*)
)
SELECT
    lookback_days, grace_minutes, min_tracked_pct, min_ontime_pct,
    count(qualified) AS qualified_reps,
    count(*) FILTER (NOT qualified) AS gained,
    (SELECT count(*) FROM scorecard WHERE qualified) - count(*) FILTER (qualified) AS lost
FROM policies LEFT JOIN passing USING (policy)
GROUP BY lookback_days, grace_minutes, min_tracked_pct, min_ontime_pct
