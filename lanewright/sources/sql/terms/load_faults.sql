-- uses: loads
-- Each load with status D and why it cannot be judged, if so.
SELECT id, CASE
    WHEN final_stop IS NULL THEN 'no_final_stop'
    WHEN appointment IS NULL THEN 'bad_appointment'
    WHEN arrival IS NULL THEN 'bad_arrival'
END AS reason
FROM loads
WHERE status = 'D'
