-- uses: noon_cycle
SELECT movement_id, load_rank, user_id FROM noon_cycle
