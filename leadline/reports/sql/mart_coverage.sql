WITH owned AS (
    SELECT listed.id
    FROM (SELECT id, unnest(components) AS component_id FROM issues) listed
    JOIN components ON components.id = component_id
    JOIN component_teams ON component = name
)
SELECT CASE WHEN project_key <> 'BC' THEN 'other_project'
            WHEN status IS NULL OR issue_type IS NULL THEN 'no_status_or_type'
            WHEN status = 'Canceled' THEN 'canceled'
            WHEN issue_type IN ('Epic', 'История') THEN 'epic_or_story'
            WHEN coalesce(len(components), 0) = 0 THEN 'no_components'
            WHEN id NOT IN (SELECT id FROM owned) THEN 'no_team'
            WHEN created IS NULL THEN 'no_created'
            WHEN created < '2023-09-04' THEN 'too_old'
            ELSE 'counted'
       END AS reason,
       count(*) AS issues,
       count(*) - count(done) AS open_issues,
       count(*) / sum(count(*)) OVER () AS share
FROM issues
GROUP BY reason
