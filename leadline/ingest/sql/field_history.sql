-- uses: distinct_changes
SELECT issue_id, field_id, row_number() OVER versions AS version, to_string AS value,
       created AS valid_from, lead(created) OVER versions AS valid_to
FROM distinct_changes
WHERE field_id IS NOT NULL AND created IS NOT NULL
WINDOW versions AS (PARTITION BY issue_id, field_id ORDER BY created, from_string, to_string)
