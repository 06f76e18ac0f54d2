-- uses: sized_issues
SELECT name AS sprint, start_dt, end_dt, id, coalesce(sp, 0) AS points, done::DATE AS done_on
FROM sized_issues
JOIN sprint_dates ON list_contains(sprints, name)
WHERE project_key = 'BC' AND start_dt IS NOT NULL AND end_dt IS NOT NULL
