-- uses: notice_texts
SELECT
    movement_id, user_id, message_id, email AS to_address, manager_email AS cc_address,
    subject, body, created_at
FROM notice_texts JOIN reps USING (user_id)
