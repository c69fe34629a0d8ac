-- uses: loads, requests
SELECT user_id, coalesce(held, 0) AS loads, coalesce(sent, 0) AS toggles, (
    SELECT if(count(*) = 1, min(r.user_id), NULL) FROM reps r
    WHERE lower(trim(r.user_id, E' \t\r\n')) = lower(trim(m.user_id, E' \t\r\n'))
) AS likely_user_id
FROM (
    FROM (SELECT dispatcher_user_id AS user_id, count(*) AS held FROM loads GROUP BY ALL)
    FULL JOIN (SELECT user_id, count(*) AS sent FROM requests GROUP BY ALL) USING (user_id)
) m
WHERE user_id NOT IN ('', 'unassigned') AND user_id NOT IN (SELECT user_id FROM reps)
