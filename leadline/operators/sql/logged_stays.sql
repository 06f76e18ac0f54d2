SELECT issue_id, from_string, to_string, created,
       rank() OVER exits AS rank,
       lead(created) OVER moves AS ended
FROM changelog
WHERE field_id = 'status'
WINDOW exits AS (PARTITION BY issue_id, from_string ORDER BY created),
       moves AS (PARTITION BY issue_id ORDER BY created, from_string, to_string)
