-- uses: all_project_facts
SELECT project_key, team, issue_type, count(*) AS row_count,
       median(ct_days) AS ct_days,
       median(in_progress_days) AS in_progress_days,
       median(lt_days) AS lt_days
FROM all_project_facts
WHERE team IS NOT NULL AND issue_created >= DATE '2023-09-04'
GROUP BY project_key, team, issue_type
