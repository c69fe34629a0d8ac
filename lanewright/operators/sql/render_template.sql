-- uses: notice_texts
SELECT movement_id, body FROM notice_texts
