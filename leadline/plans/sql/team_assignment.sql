-- uses: distinct_issue_rows
SELECT key, component, team FROM distinct_issue_rows LEFT JOIN component_teams USING (component)
