-- uses: team_slice, workload_rules
SELECT * REPLACE (coalesce(load_type, '') AS load_type, coalesce(weight, 1) AS weight),
       in_progress_days::DECIMAL(22, 4) * coalesce(weight, 1) AS effort
FROM team_slice
LEFT JOIN workload_rules USING (issue_type)
