-- uses: component_facts
SELECT dt AS report_date, team, issue_type, count(*) AS row_count,
       median(ct_days) AS ct_days,
       median(in_progress_days) AS in_progress_days,
       median(lt_days) AS lt_days
FROM work_calendar
JOIN component_facts ON issue_created BETWEEN dt - 180 AND dt - 1
WHERE day(dt) = 1 AND dt <= DATE '2024-03-01' AND team IS NOT NULL
GROUP BY dt, team, issue_type
