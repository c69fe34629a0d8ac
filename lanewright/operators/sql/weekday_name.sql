SELECT DISTINCT event_id, dayname(ts AT TIME ZONE 'UTC') AS weekday_name FROM toggles
