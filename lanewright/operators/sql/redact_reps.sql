SELECT * EXCLUDE (email, manager_email, work_days, movements) FROM reps
