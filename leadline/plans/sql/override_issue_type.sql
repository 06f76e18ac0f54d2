-- uses: scoped_issues
SELECT key, scoped_issues.issue_type AS original_type,
       if(key IN (SELECT key FROM fail_list), 'Fail', scoped_issues.issue_type) AS issue_type
FROM scoped_issues
