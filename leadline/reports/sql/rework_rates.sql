WITH per_issue AS (
    SELECT issue_id AS id,
           count(*) FILTER (from_string IN ('In Review', 'Reporter Review')
                            AND to_string IN ('In Progress', 'To Do')) AS bounces,
           count(*) FILTER (from_string = 'Done') AS reopenings,
           count(*) FILTER (to_string = 'Backlog') AS shelvings
    FROM changelog
    WHERE field_id = 'status'
    GROUP BY issue_id
)
SELECT project_key, issue_type, count(*) AS issues,
       count(*) FILTER (bounces > 0) AS bounced,
       count(*) FILTER (reopenings > 0) AS reopened,
       count(*) FILTER (shelvings > 0) AS shelved,
       avg((bounces + reopenings + shelvings = 0)::INT) AS first_pass_share
FROM per_issue
JOIN issues USING (id)
GROUP BY project_key, issue_type
