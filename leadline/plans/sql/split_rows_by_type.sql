-- uses: booked_rows
SELECT key, issue_type, in_progress_days, load_type, weight::DOUBLE AS weight FROM booked_rows
