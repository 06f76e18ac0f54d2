-- uses: distinct_stays
WITH changes AS (
    SELECT *, max(preceded_at) FILTER (preceded_at < created) OVER (PARTITION BY issue_id, created)
                  AS previous_at
    FROM distinct_stays
)
SELECT issue_id, created, from_string, to_string, previous_at
FROM changes own
ANTI JOIN changes earlier
    ON earlier.issue_id = own.issue_id AND earlier.created = own.previous_at
   AND earlier.to_string IS NOT DISTINCT FROM own.from_string
ANTI JOIN changes beside
    ON beside.issue_id = own.issue_id AND beside.created = own.created AND beside.nth <> own.nth
   AND beside.to_string IS NOT DISTINCT FROM own.from_string
WHERE previous_at IS NOT NULL
