-- uses: notice_texts
SELECT
    message_id, movement_id, coalesce(email, '') AS to_addresses,
    coalesce(manager_email, '') AS cc_addresses, subject, body
FROM notice_texts JOIN reps USING (user_id)
