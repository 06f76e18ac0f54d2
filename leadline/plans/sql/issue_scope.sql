-- uses: scoped_issues
SELECT * EXCLUDE (sp, done_or_now) FROM scoped_issues
