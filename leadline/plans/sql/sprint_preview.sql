-- uses: sprint_issues
SELECT * FROM sprint_issues ORDER BY key, component_id NULLS LAST LIMIT 10
