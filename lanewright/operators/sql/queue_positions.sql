-- uses: queue
SELECT movement_id, load_rank FROM queue
