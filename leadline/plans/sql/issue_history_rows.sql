-- uses: issue_extract, status_history
SELECT key, issue_type, assignee, component, issue_created, done_or_now,
       from_string, to_string, log_created, rank, status_ended
FROM issue_extract
LEFT JOIN status_history USING (key)
