-- uses: scoped_issues
SELECT key, created::DATE AS created, done::DATE AS done FROM scoped_issues
