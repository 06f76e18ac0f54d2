-- uses: stats_detailed
SELECT grouping(team, issue_type, year_created)::INT AS level, team, issue_type, year_created,
       count(*) AS row_count,
       count(DISTINCT key) AS issues,
       avg(lt_days) AS mean_lt_days,
       sum(coalesce(in_progress_days, 0)) FILTER (done IS NOT NULL AND ct_days > 0)
           / sum(ct_days) FILTER (done IS NOT NULL AND ct_days > 0) AS flow_efficiency
FROM stats_detailed
GROUP BY CUBE (team, issue_type, year_created)
HAVING count(*) > 0
