WITH changes AS (
    SELECT issue_id, field_id, from_string, to_string, created, min(loaded_at) AS loaded_at
    FROM changelog
    GROUP BY ALL
)
SELECT project_key, strftime(changes.created::DATE, '%Y-%m') AS month,
       count(*) AS changes,
       count(DISTINCT issue_id) AS issues,
       max(loaded_at) AS last_loaded_at,
       sum(length(concat(from_string, to_string)))::BIGINT AS text_chars
FROM changes
LEFT JOIN issues ON id = issue_id
GROUP BY ALL
