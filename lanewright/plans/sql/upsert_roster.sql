-- uses: put_roster, weekdays
SELECT
    user_id, put_id, email, manager_email, in_office,
    coalesce(qualified = 'true', false) AS qualified,
    coalesce((
        SELECT string_agg(weekday_name, ',' ORDER BY weekday_no)
        FROM weekdays WHERE list_contains(work_days, weekday_name)
            OR contains(days_text, weekday_name)
    ), '') AS weekdays
FROM put_roster
