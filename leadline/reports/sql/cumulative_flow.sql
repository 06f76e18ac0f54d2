-- uses: distinct_stays
SELECT project_key, dt, to_string AS status, count(*) AS issues
FROM distinct_stays stay
JOIN issues ON id = issue_id
JOIN work_calendar ON dt >= stay.created::DATE AND dt < coalesce(ended::DATE, 'infinity')
WHERE dt <= DATE '2024-03-01' AND to_string IS NOT NULL
GROUP BY project_key, dt, to_string
