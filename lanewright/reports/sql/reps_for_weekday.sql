-- uses: roster, weekdays
SELECT weekday_name, user_id, weekday_no, qualified
FROM roster JOIN weekdays ON list_contains(work_days, weekday_name)
