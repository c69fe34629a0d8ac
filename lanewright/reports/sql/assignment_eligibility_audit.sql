-- uses: dispatched, history
SELECT
    change_id, movement_id, d.user_id, event_id,
    CASE WHEN event_id IS NULL THEN 'unknown' WHEN toggle = 'yes' THEN 'in'
        ELSE 'out' END AS office_state,
    qualified AS qualified_then, office_state = 'out' OR qualified IS FALSE AS breach
FROM dispatched d
ASOF LEFT JOIN (
    SELECT DISTINCT user_id, ts AT TIME ZONE 'UTC' AS sent_at, event_id, toggle FROM toggles
    QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, ts)
) t ON t.user_id = d.user_id AND changed_at >= sent_at
ASOF LEFT JOIN history h ON h.user_id = d.user_id AND changed_at >= run_date + INTERVAL 12 HOUR
