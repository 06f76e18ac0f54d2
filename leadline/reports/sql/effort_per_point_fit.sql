-- uses: finished_by_team
SELECT team, issue_type, count(*) AS issues,
       if(count(DISTINCT sp) > 1, regr_slope(in_progress_days, sp), NULL) AS days_per_point,
       if(count(DISTINCT sp) > 1, regr_intercept(in_progress_days, sp), NULL) AS base_days,
       avg(sp) AS mean_points,
       avg(in_progress_days) AS mean_days
FROM finished_by_team
WHERE sp IS NOT NULL AND in_progress_days IS NOT NULL
GROUP BY team, issue_type
