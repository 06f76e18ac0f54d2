-- uses: stats_detailed
SELECT key, epic, issue_type, year_created, month_created, team, in_progress_days
FROM stats_detailed
WHERE team = 'sales'
