-- uses: stats_detailed, stats_median, sales_efficiency
SELECT 'stats_detailed' AS table_name, count(*) AS row_count,
       coalesce(sum(in_progress_days), 0) AS in_progress_days,
       count(*) FILTER (issue_type = 'Fail') AS fail_rows
FROM stats_detailed
UNION ALL
SELECT 'stats_median', count(*), coalesce(sum(in_progress_days), 0),
       count(*) FILTER (issue_type = 'Fail')
FROM stats_median
UNION ALL
SELECT 'sales_efficiency', count(*), coalesce(sum(in_progress_days), 0), 0
FROM sales_efficiency
