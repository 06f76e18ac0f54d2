-- uses: finished_by_team
SELECT team, strftime(done, '%Y-%m') AS done_month,
       (row_number() OVER (PARTITION BY team, done_month ORDER BY ct_days DESC, key))::INT AS place,
       key, issue_type, ct_days,
       CASE greatest(to_do_days, in_progress_days, in_review_days, reporter_review_days)
            WHEN to_do_days THEN 'To Do'
            WHEN in_progress_days THEN 'In Progress'
            WHEN in_review_days THEN 'In Review'
            WHEN reporter_review_days THEN 'Reporter Review'
       END AS longest_status
FROM finished_by_team
WHERE ct_days IS NOT NULL
QUALIFY place <= 10
