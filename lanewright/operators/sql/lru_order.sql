-- uses: rotation
SELECT * FROM rotation
