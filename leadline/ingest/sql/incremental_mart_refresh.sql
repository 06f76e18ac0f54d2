-- uses: component_facts
WITH loads AS (
    SELECT issue_id AS id, max(loaded_at) AS last_load
    FROM changelog
    WHERE field_id = 'status'
    GROUP BY issue_id
)
SELECT key, component, ct_days, lt_days,
       in_progress_days, in_review_days, reporter_review_days, to_do_days,
       CASE WHEN last_load >= '2024-02-15' THEN 2 WHEN last_load >= '2024-02-01' THEN 1 ELSE 0 END
           AS last_run
FROM component_facts
LEFT JOIN loads USING (id)
