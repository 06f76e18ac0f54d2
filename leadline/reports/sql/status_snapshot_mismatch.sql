-- uses: distinct_stays
WITH latest AS (
    SELECT * FROM distinct_stays
    WHERE to_string IS NOT NULL
    QUALIFY created = max(created) OVER (PARTITION BY issue_id)
)
SELECT id, key, status, min(to_string) AS logged_status, max(latest.created) AS last_changed
FROM latest
JOIN issues ON id = issue_id
GROUP BY id, key, status
HAVING count(*) FILTER (to_string = status) = 0
