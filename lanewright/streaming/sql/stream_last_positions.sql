-- uses: positions
SELECT movement_id, last_seq, latitude, longitude, tracked FROM positions
