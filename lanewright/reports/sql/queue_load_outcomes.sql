-- uses: outcomes, dispatched, changes
SELECT
    date_trunc('week', arrival)::DATE AS week_start,
    if(movement_id IN (SELECT movement_id FROM dispatched), 'queue', 'direct') AS route,
    count(*) AS loads,
    count(*) FILTER (tracked) AS tracked_loads, count(*) FILTER (on_time) AS ontime_loads,
    count(*) FILTER (movement_id IN (
        SELECT movement_id FROM changes WHERE accepted AND from_user_id <> 'unassigned'
    )) AS handed_over
FROM outcomes
GROUP BY week_start, route
