-- uses: puts
-- The latest valid write of each id, and the stored reps without one.
SELECT
    doc ->> 'user_id' AS user_id, put_id, doc ->> 'email' AS email,
    doc ->> 'manager_email' AS manager_email, doc ->> 'inOffice' AS in_office,
    if(json_type(doc, '$.qualified') = 'VARCHAR', doc ->> 'qualified', NULL) AS qualified,
    doc ->> '$.days[*]' AS work_days,
    if(json_type(doc, '$.days') = 'VARCHAR', doc ->> 'days', NULL) AS days_text
FROM puts
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY put_at DESC, put_id DESC) = 1
UNION ALL BY NAME
FROM reps WHERE user_id NOT IN (SELECT doc ->> 'user_id' FROM puts WHERE reason IS NULL)
