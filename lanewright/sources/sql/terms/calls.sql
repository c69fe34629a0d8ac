-- Each call-in once.
SELECT DISTINCT
    movement_id, callin_seq, latitude, longitude, channel,
    called_at AT TIME ZONE 'UTC' AS called_at,
    received_at AT TIME ZONE 'UTC' AS received_at
FROM callins
