-- uses: deliverable_issues
SELECT * FROM deliverable_issues WHERE project_key = 'BC'
