-- uses: dispatched, sent_notices
SELECT * FROM dispatched d
WHERE NOT EXISTS (
    FROM sent_notices n
    WHERE n.movement_id = d.movement_id AND sent_at >= changed_at
        AND sent_at < changed_at + INTERVAL 5 MINUTE
)
