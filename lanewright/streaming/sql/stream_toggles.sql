-- uses: toggled_roster
SELECT
    user_id, in_office, ts AS toggled_at, event_id,
    coalesce(in_office = 'yes' AND qualified = 'true', false) AS eligible
FROM toggled_roster
