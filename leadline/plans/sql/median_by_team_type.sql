-- uses: component_facts
SELECT team, issue_type, count(*) AS row_count,
       median(ct_days) AS ct_days,
       median(in_progress_days) AS in_progress_days,
       median(lt_days) AS lt_days
FROM component_facts
WHERE team IS NOT NULL
GROUP BY team, issue_type
