-- uses: finished_by_team
SELECT team, sp, count(*) AS issues,
       quantile_cont(in_progress_days, 0.5) AS progress_p50,
       quantile_cont(in_progress_days, 0.85) AS progress_p85,
       quantile_cont(ct_days, 0.5) AS cycle_p50,
       quantile_cont(ct_days, 0.85) AS cycle_p85
FROM finished_by_team
GROUP BY team, sp
