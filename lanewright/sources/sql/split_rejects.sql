-- uses: load_faults
SELECT * FROM load_faults
