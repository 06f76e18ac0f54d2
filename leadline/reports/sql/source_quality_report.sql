-- uses: distinct_changes
WITH unknown_components AS (
    SELECT listed.id
    FROM (SELECT id, unnest(components) AS component_id FROM issues) listed
    ANTI JOIN components ON components.id = component_id
),
issue_checks AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (status IS NULL OR issue_type IS NULL) AS no_status_or_type,
           count(*) FILTER (created IS NULL) AS no_created,
           count(*) FILTER (done < created) AS done_before_created,
           count(*) FILTER (coalesce(len(components), 0) = 0) AS no_components,
           count(*) FILTER (id IN (SELECT id FROM unknown_components)) AS unknown_component,
           count(*) FILTER (
               assignee_key IS NOT NULL AND assignee_key NOT IN (SELECT key FROM tracker_users)
               OR reporter_key IS NOT NULL AND reporter_key NOT IN (SELECT key FROM tracker_users)
           ) AS unknown_user,
           count(epic) FILTER (epic NOT IN (SELECT key FROM issues WHERE issue_type = 'Epic'))
               AS bad_epic
    FROM issues
),
change_checks AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (id IS NULL) AS unknown_issue,
           count(*) FILTER (changelog.created IS NULL) AS no_time,
           count(*) FILTER (changelog.created < issues.created) AS before_creation,
           count(*) - (SELECT count(*) FROM distinct_changes) AS repeat
    FROM changelog
    LEFT JOIN issues ON id = issue_id
)
SELECT 'issues' AS table_name, check_name, bad_rows, total_rows
FROM issue_checks UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
UNION ALL
SELECT 'changelog', check_name, bad_rows, total_rows
FROM change_checks UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
