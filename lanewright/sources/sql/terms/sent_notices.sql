-- Each sent notice once.
SELECT DISTINCT mail_id, subject[10:] AS movement_id, sent_at AT TIME ZONE 'UTC' AS sent_at
FROM mail_log
WHERE starts_with(subject, 'New load ')
