-- uses: noon_cycle
SELECT * FROM noon_cycle
