-- uses: scoped_issues, status_history
SELECT key, status, from_string, to_string, log_created, rank, status_ended
FROM scoped_issues
LEFT JOIN status_history USING (key)
