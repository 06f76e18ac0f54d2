-- uses: sized_issues
WITH project AS (SELECT * FROM sized_issues WHERE project_key = 'BC'),
names AS (
    SELECT DISTINCT listed.id, sp, name AS component
    FROM (SELECT id, sp, unnest(if(len(components) > 0, components, [NULL])) AS component_id
          FROM project) listed
    LEFT JOIN components ON components.id = component_id
),
parts AS (SELECT id, component, coalesce(sp, 0) / count(*) OVER (PARTITION BY id) AS part FROM names),
planned AS (SELECT DISTINCT id, unnest(sprints) AS sprint FROM project)
SELECT sprint, component, count(*) AS issues, sum(part) AS points
FROM planned
JOIN parts USING (id)
WHERE sprint IS NOT NULL
GROUP BY sprint, component
