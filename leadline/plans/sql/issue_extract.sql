-- uses: scoped_issues, user_names, epic_names, component_names
SELECT key, scoped_issues.epic, epic_name, issue_type, assignee, reporter, component, status,
       sprints, labels, created AS issue_created, done_or_now, done
FROM scoped_issues
JOIN user_names USING (key)
JOIN epic_names USING (key)
JOIN component_names USING (key)
