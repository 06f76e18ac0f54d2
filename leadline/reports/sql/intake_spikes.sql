WITH names AS (
    SELECT DISTINCT listed.id, name
    FROM (SELECT id, unnest(issues.components) AS component_id FROM issues) listed
    JOIN components ON components.id = component_id
    WHERE name IS NOT NULL
),
daily AS (
    SELECT project_key, name AS component, created::DATE AS dt, count(*) AS n
    FROM issues
    LEFT JOIN names USING (id)
    WHERE created IS NOT NULL
    GROUP BY ALL
),
comparable AS (
    SELECT own.dt, other.dt AS earlier
    FROM work_calendar own
    JOIN work_calendar other ON other.day_type = own.day_type AND other.dt < own.dt
    QUALIFY row_number() OVER (PARTITION BY own.dt ORDER BY other.dt DESC) <= 20
),
compared AS (
    SELECT own.project_key, own.component, own.dt, own.n AS issues,
           if(count(earlier) = 20, median(coalesce(other.n, 0)), NULL) AS usual_issues
    FROM daily own
    LEFT JOIN comparable USING (dt)
    LEFT JOIN daily other ON other.dt = earlier AND other.project_key = own.project_key
        AND other.component IS NOT DISTINCT FROM own.component
    GROUP BY ALL
)
SELECT *, coalesce(issues > 2 * usual_issues + 3, false) AS spike FROM compared
