-- uses: component_facts
WITH booked AS (
    SELECT team, year_created, month_created,
           CASE WHEN reporter_key IS NULL THEN 'unknown'
                WHEN reporter_key IN (SELECT assignee_key FROM issues WHERE project_key = 'BC')
                    THEN 'internal'
                ELSE 'business'
           END AS requester,
           count(DISTINCT key) AS issues,
           coalesce(sum(in_progress_days), 0) AS in_progress_days
    FROM component_facts
    WHERE team IS NOT NULL AND issue_created IS NOT NULL
    GROUP BY team, year_created, month_created, requester
)
SELECT *, in_progress_days / nullif(sum(in_progress_days) OVER team_month, 0) AS share
FROM booked
WINDOW team_month AS (PARTITION BY team, year_created, month_created)
