-- uses: scoped_issues
SELECT key,
       assignee_key, (SELECT name FROM tracker_users u WHERE u.key = assignee_key) AS assignee,
       reporter_key, (SELECT name FROM tracker_users u WHERE u.key = reporter_key) AS reporter
FROM scoped_issues
