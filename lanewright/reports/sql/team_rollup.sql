-- uses: scorecard
SELECT
    if(grouping(manager_email) = 1, 'all', 'team') AS grain, manager_email,
    count(*) AS rep_count,
    count(*) FILTER (s.qualified) AS qualified_reps,
    count(*) FILTER (s.qualified AND s.in_office = 'yes') AS available_reps,
    coalesce(sum(s.load_counter), 0)::BIGINT AS loads,
    coalesce(sum(s.track_counter), 0)::BIGINT AS tracked_loads,
    coalesce(sum(s.ontime_counter), 0)::BIGINT AS ontime_loads,
    100 * tracked_loads // nullif(loads, 0) AS tracking,
    100 * ontime_loads // nullif(loads, 0) AS ontime
FROM scorecard s JOIN reps USING (user_id)
GROUP BY ROLLUP (manager_email)
