-- uses: progress_by_holder
SELECT assignee_key, name, sum(to_us - from_us) / 86400e6 AS in_progress_days, count(DISTINCT id) AS issues
FROM progress_by_holder
LEFT JOIN tracker_users ON key = assignee_key
GROUP BY assignee_key, name
