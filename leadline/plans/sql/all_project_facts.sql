-- uses: measured_issues
WITH names AS (
    SELECT DISTINCT listed.id, components.name AS component
    FROM (SELECT id, unnest(components) AS component_id FROM issues) listed
    LEFT JOIN components ON components.id = component_id
)
SELECT * REPLACE (done::DATE AS done),
       created::DATE AS issue_created,
       strftime(created::DATE, '%U') AS week_created,
       strftime(created::DATE, '%m') AS month_created,
       strftime(created::DATE, '%Y') AS year_created,
       strftime(created::DATE, '%Y-%U') AS year_week_created
FROM measured_issues
JOIN names USING (id)
LEFT JOIN component_teams USING (component)
