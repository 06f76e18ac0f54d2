-- uses: scoped_issues
SELECT key, unnest(components) AS component_id FROM scoped_issues
