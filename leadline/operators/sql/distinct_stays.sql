-- uses: distinct_changes
SELECT issue_id, from_string, to_string, created,
       row_number() OVER moves AS nth,
       lag(created) OVER moves AS preceded_at,
       lead(created) OVER moves AS ended,
       (epoch_us(lead(created) OVER moves) - epoch_us(created)) / 86400e6 AS days
FROM distinct_changes
WHERE field_id = 'status' AND created IS NOT NULL
WINDOW moves AS (PARTITION BY issue_id ORDER BY created, from_string, to_string)
