-- uses: deliverable_issues
WITH events AS (
    SELECT project_key, created AS moment, 1 AS opened, 0 AS closed, 0 AS points
    FROM deliverable_issues
    WHERE created IS NOT NULL
    UNION ALL
    SELECT project_key, done, 0, 1, coalesce(sp, 0)
    FROM deliverable_issues
    WHERE created IS NOT NULL AND done IS NOT NULL
)
SELECT project_key, strftime(moment::DATE, '%Y-%U') AS year_week,
       sum(opened)::BIGINT AS created_issues,
       sum(closed)::BIGINT AS done_issues,
       sum(points)::BIGINT AS done_points,
       (sum(sum(opened - closed)) OVER (PARTITION BY project_key ORDER BY year_week))::BIGINT
           AS open_issues
FROM events
GROUP BY project_key, year_week
