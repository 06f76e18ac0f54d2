-- uses: distinct_changes
WITH changes AS (
    SELECT *, created <= '2023-07-01' AS past,
           row_number() OVER (PARTITION BY issue_id, field_id ORDER BY created, from_string, to_string)
               AS nth
    FROM distinct_changes
    WHERE created IS NOT NULL AND field_id IN ('status', 'assignee')
),
logged AS (
    SELECT issue_id, field_id, if(past, to_string, from_string) AS value, if(past, created, NULL) AS since
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY issue_id, field_id ORDER BY if(past, -nth, nth)) = 1
)
SELECT id, key,
       if(s.issue_id IS NULL, issues.status, s.value) AS status,
       if(a.issue_id IS NULL, issues.assignee_key, a.value) AS assignee_key,
       coalesce(s.since, created) AS status_since
FROM issues
LEFT JOIN logged s ON s.issue_id = id AND s.field_id = 'status'
LEFT JOIN logged a ON a.issue_id = id AND a.field_id = 'assignee'
WHERE created <= '2023-07-01'
