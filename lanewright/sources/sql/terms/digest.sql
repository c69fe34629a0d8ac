-- uses: scorecard
-- The morning message of the daily run.
WITH listed AS (
    SELECT count(*) AS reps, string_agg(
        '<div>' || user_id.replace('&', '&amp;').replace('<', '&lt;').replace('>',
            '&gt;') || '</div>',
        '' ORDER BY user_id) AS html
    FROM scorecard WHERE qualified
)
SELECT
    kind,
    sha256(concat_ws('|', kind, epoch_us(TIMESTAMP '2024-01-31 12:00'), 0)) AS message_id,
    coalesce(list_aggregate(to_addresses, 'string_agg', ','), '') AS recipients,
    subject,
    replace(body, '{{user-list}}', (SELECT coalesce(html, '') FROM listed)) AS body,
    (SELECT reps FROM listed) AS rep_count,
    TIMESTAMP '2024-01-31 12:00' AS created_at
FROM mail_templates
WHERE kind = 'digest'
