-- uses: digest
SELECT * FROM digest
