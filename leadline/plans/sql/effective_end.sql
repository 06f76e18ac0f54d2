-- uses: scoped_issues
SELECT key, done, done_or_now FROM scoped_issues
