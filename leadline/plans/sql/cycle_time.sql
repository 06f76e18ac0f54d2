-- uses: measured_issues
SELECT key, ct_days FROM measured_issues WHERE project_key = 'BC'
