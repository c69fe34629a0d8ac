-- uses: roster
SELECT user_id, tracking, ontime FROM roster
