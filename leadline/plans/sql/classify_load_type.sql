-- uses: override_issue_type, workload_rules
SELECT issue_type, coalesce(load_type, '') AS load_type, count(*) AS issues
FROM override_issue_type
LEFT JOIN workload_rules USING (issue_type)
GROUP BY ALL
