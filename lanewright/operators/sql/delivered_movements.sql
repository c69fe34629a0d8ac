SELECT DISTINCT id, dispatcher_user_id, carrier_id FROM movements WHERE status = 'D'
