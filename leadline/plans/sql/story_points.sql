-- uses: scoped_issues
SELECT key, labels, sp FROM scoped_issues
