-- uses: noon_cycle
-- The notice that each pending load gets if that cycle assigns it.
SELECT
    movement_id, user_id, TIMESTAMP '2024-01-31 12:00' AS created_at,
    sha256(concat_ws('|', kind, epoch_us(created_at), movement_id)) AS message_id,
    replace(subject, '{{ order_id }}', movement_id) AS subject,
    replace(body, '{{ order_id }}',
        movement_id.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')) AS body
FROM noon_cycle JOIN mail_templates ON kind = 'notice'
