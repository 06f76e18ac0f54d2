WITH listed AS (SELECT key, count(*) AS times FROM fail_list GROUP BY key),
titles AS (
    SELECT key, summary,
           coalesce(project_key = 'BC' AND summary ILIKE '%исследование%', false) AS marked
    FROM issues
)
SELECT key,
       CASE WHEN marked AND times > 0 THEN 'confirmed'
            WHEN marked THEN 'not_listed'
            WHEN NOT marked THEN 'not_marked'
            ELSE 'unknown_key'
       END AS verdict,
       coalesce(times, 0) AS times_listed,
       summary
FROM titles
FULL JOIN listed USING (key)
WHERE marked OR times > 0
