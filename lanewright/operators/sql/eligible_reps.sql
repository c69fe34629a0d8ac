SELECT user_id, email, manager_email FROM reps WHERE qualified = 'true' AND in_office = 'yes'
