-- uses: dispatched, roster
WITH weekly AS (
    SELECT date_trunc('week', changed_at)::DATE AS week_start, * FROM dispatched
), shares AS (
    SELECT week_start, user_id, count(change_id) AS share
    FROM (SELECT DISTINCT week_start FROM weekly) JOIN roster ON qualified
    LEFT JOIN weekly USING (week_start, user_id)
    GROUP BY ALL
), differences AS (
    SELECT week_start, sum(abs(a.share - b.share)) AS total
    FROM shares a JOIN shares b USING (week_start) GROUP BY ALL
)
SELECT
    week_start, count(user_id) AS pool_size, coalesce(sum(share), 0)::BIGINT AS pool_dispatches,
    dispatches - pool_dispatches AS other_dispatches,
    count(*) FILTER (share = 0) AS unserved_reps, coalesce(max(share), 0) AS max_share,
    total / nullif(2 * pool_size * pool_dispatches, 0) AS gini
FROM (SELECT week_start, count(*) AS dispatches FROM weekly GROUP BY ALL)
LEFT JOIN shares USING (week_start)
LEFT JOIN differences USING (week_start)
GROUP BY week_start, dispatches, total
