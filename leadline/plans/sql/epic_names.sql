-- uses: scoped_issues
SELECT child.key, child.epic, parent.summary AS epic_name
FROM scoped_issues child
LEFT JOIN issues parent ON parent.key = child.epic AND parent.issue_type = 'Epic'
