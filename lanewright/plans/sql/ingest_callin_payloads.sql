-- uses: callin_items
SELECT * EXCLUDE (response_id, is_latest) FROM callin_items WHERE is_latest
