-- uses: roster, weekdays
SELECT
    user_id, email, manager_email, in_office, load_counter,
    coalesce((
        SELECT string_agg(weekday_name, ',' ORDER BY weekday_no)
        FROM weekdays WHERE list_contains(work_days, weekday_name)
    ), '') AS weekdays,
    qualified, coalesce(len(movements), 0)::INT AS listed_loads, last_used,
    replace(strftime(last_used, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_used_text
FROM roster
