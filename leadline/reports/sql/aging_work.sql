-- uses: sized_issues, distinct_stays, closed_stays
WITH waiting AS (
    SELECT key, project_key, status,
           (epoch_us(done_or_now) - epoch_us(distinct_stays.created)) / 86400e6 AS age_days
    FROM sized_issues
    JOIN distinct_stays ON issue_id = id AND ended IS NULL
    WHERE done IS NULL AND status IN ('To Do', 'In Progress', 'In Review', 'Reporter Review')
)
SELECT key, project_key, status, age_days, avg((days < age_days)::INT) AS share_shorter
FROM waiting
LEFT JOIN closed_stays USING (project_key, status)
GROUP BY ALL
