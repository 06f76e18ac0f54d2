-- uses: distinct_stays
SELECT project_key, to_string AS status, days
FROM distinct_stays
JOIN issues ON id = issue_id
WHERE ended IS NOT NULL AND to_string IS NOT NULL
