-- uses: callin_items
SELECT * EXCLUDE (is_latest) FROM callin_items
