WITH lists AS (
    SELECT issue_id, created::DATE AS day,
           coalesce([trim(part, ' ') FOR part IN string_split(from_string, ',')], []) AS was,
           coalesce([trim(part, ' ') FOR part IN string_split(to_string, ',')], []) AS became
    FROM changelog
    WHERE field_id = 'sprint'
),
per_issue AS (
    SELECT name AS sprint, issue_id,
           bool_or(list_contains(became, name) AND NOT list_contains(was, name)) AS added,
           bool_or(list_contains(was, name) AND NOT list_contains(became, name)) AS removed
    FROM sprint_dates
    LEFT JOIN lists ON day > start_dt AND day <= end_dt
    WHERE start_dt IS NOT NULL AND end_dt IS NOT NULL
    GROUP BY name, issue_id
)
SELECT sprint,
       count(*) FILTER (added) AS added_issues,
       count(*) FILTER (removed) AS removed_issues,
       count(*) FILTER (added AND removed) AS churned_issues
FROM per_issue
GROUP BY sprint
