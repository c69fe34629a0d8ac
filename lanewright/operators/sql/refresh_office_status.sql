SELECT user_id, in_office AS stored,
    if(list_contains(work_days, 'Wednesday'), 'yes', 'no') AS in_office
FROM reps
