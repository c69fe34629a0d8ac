-- uses: fixes
SELECT
    movement_id, callin_seq, lag(callin_seq) OVER route AS previous_seq,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(latitude - lag(latitude) OVER route) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER route))
            * pow(sin(radians(longitude - lag(longitude) OVER route) / 2), 2)
    ))) AS distance_km,
    abs(epoch_us(called_at) - epoch_us(lag(called_at) OVER route)) // 1000000 AS elapsed_seconds
FROM fixes
WINDOW route AS (PARTITION BY movement_id ORDER BY callin_seq)
QUALIFY distance_km > 20 + 130 * elapsed_seconds / 3600
