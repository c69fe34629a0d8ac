-- uses: deliveries, queue
WITH expired AS (
    SELECT movement_id, arrival::DATE AS arrival_date
    FROM deliveries
    WHERE arrival <= '2024-01-17 12:00'
        AND movement_id NOT IN (SELECT movement_id FROM queue)
        AND movement_id NOT IN (SELECT id FROM movement_updates WHERE status_code // 100 = 2)
), records AS (
    SELECT 'movements' AS source_table, id AS movement_id, 0 AS number FROM movements
    UNION SELECT 'callins', movement_id, callin_seq FROM callins
    UNION SELECT 'reassignments', movement_id, change_id FROM reassignments
    UNION SELECT 'mail_log', if(starts_with(subject, 'New load '), subject[10:], NULL), mail_id
    FROM mail_log
)
SELECT
    source_table, if(arrival_date IS NULL, 'live', 'archive') AS tier, arrival_date,
    count(*) AS row_count, count(DISTINCT movement_id) AS loads
FROM records LEFT JOIN expired USING (movement_id)
GROUP BY ALL
