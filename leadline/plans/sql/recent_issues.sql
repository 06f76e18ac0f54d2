-- uses: component_facts
SELECT key, component, team, issue_type, issue_created, ct_days, in_progress_days, lt_days
FROM component_facts
WHERE team IS NOT NULL AND issue_created >= TIMESTAMP '2024-03-01 12:00:00' - INTERVAL 180 DAY
