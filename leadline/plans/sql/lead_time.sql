-- uses: measured_issues
SELECT key, lt_days FROM measured_issues WHERE project_key = 'BC'
