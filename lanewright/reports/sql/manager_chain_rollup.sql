-- uses: scorecard
WITH RECURSIVE chains AS (
    SELECT user_id, [manager_email] AS path FROM reps WHERE manager_email IS NOT NULL
    UNION
    SELECT chains.user_id, list_append(path, manager_email)
    FROM chains JOIN reps ON email = path[-1]
    WHERE NOT list_contains(path, manager_email)
)
SELECT
    manager_email, count(*) FILTER (distance = 1) AS direct_reps, count(*) AS all_reps,
    max(distance)::INT AS max_distance, count(*) FILTER (qualified) AS qualified_reps,
    sum(load_counter)::BIGINT AS loads
FROM (SELECT user_id, path[-1] AS manager_email, min(len(path)) AS distance
    FROM chains GROUP BY ALL)
JOIN scorecard USING (user_id)
GROUP BY manager_email
