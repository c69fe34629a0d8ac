-- uses: loads
SELECT id AS movement_id, final_stop.* FROM loads
