SELECT
    user_id, load_counter, track_counter, ontime_counter,
    (load_counter > 0 AND 10 * track_counter >= 8 * load_counter
        AND 10 * ontime_counter >= 9 * load_counter) IS TRUE AS qualifies
FROM reps
