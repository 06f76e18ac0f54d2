-- uses: scoped_issues, distinct_stays
SELECT key,
       (epoch_us(if(count(issue_id) = 0 AND status = 'Backlog',
                    TIMESTAMPTZ '2024-03-01 12:00:00+00',
                    min(stay.created) FILTER (nth = 1 AND from_string = 'Backlog')))
        - epoch_us(issue.created)) / 86400e6 AS first_wait_days,
       count(*) FILTER (to_string = 'Backlog') AS return_count,
       coalesce(sum(days) FILTER (to_string = 'Backlog'), 0) AS return_days
FROM scoped_issues issue
LEFT JOIN distinct_stays stay ON issue_id = id
GROUP BY key, status, issue.created
