-- uses: scoped_issues, logged_stays
SELECT key, from_string, to_string, logged_stays.created AS log_created, rank, ended AS status_ended
FROM logged_stays
JOIN scoped_issues ON id = issue_id
