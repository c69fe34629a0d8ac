-- uses: changes, sent_notices
SELECT
    movement_id, coalesce(taken, 0) AS dispatches, coalesce(failed, 0) AS refused,
    coalesce(sent, 0) AS notices,
    CASE
        WHEN notices < dispatches THEN 'missing'
        WHEN notices - dispatches <= refused THEN 'sent_for_refused'
        ELSE 'surplus'
    END AS finding
FROM (
    SELECT movement_id, count(*) FILTER (accepted) AS taken, count(*)
        FILTER (NOT accepted) AS failed
    FROM changes WHERE from_user_id = 'unassigned' GROUP BY ALL
)
FULL JOIN (SELECT movement_id, count(*) AS sent FROM sent_notices GROUP BY ALL) USING (movement_id)
WHERE notices <> dispatches
