-- uses: roster
SELECT user_id, qualified, check_passed FROM roster
