-- uses: booked_rows
SELECT key, load_type, effort::DOUBLE AS effort_days FROM booked_rows
