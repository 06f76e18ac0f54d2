-- uses: issue_extract, status_history, stats_detailed, stats_median, sales_efficiency
SELECT 'read' AS stage, 'issues' AS table_name, count(*) AS row_count FROM issue_extract
UNION ALL SELECT 'read', 'changelog', count(*) FROM status_history
UNION ALL SELECT 'read', 'work_calendar', count(*) FROM work_calendar
UNION ALL SELECT 'written', 'stats_detailed', count(*) FROM stats_detailed
UNION ALL SELECT 'written', 'stats_median', count(*) FROM stats_median
UNION ALL SELECT 'written', 'sales_efficiency', count(*) FROM sales_efficiency
