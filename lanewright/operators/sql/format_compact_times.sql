-- uses: loads
SELECT id, booked_at, strftime(booked_at, '%Y%m%d%H%M%S-0000') AS booked_compact FROM loads
