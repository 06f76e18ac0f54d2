-- uses: component_facts
WITH booked AS (
    SELECT team, year_created, month_created, parent.key AS epic, parent.summary AS epic_name,
           count(DISTINCT child.key) AS issues,
           coalesce(sum(in_progress_days), 0) AS in_progress_days
    FROM component_facts child
    LEFT JOIN issues parent ON parent.key = child.epic AND parent.issue_type = 'Epic'
    WHERE team IS NOT NULL AND issue_created IS NOT NULL
    GROUP BY ALL
)
SELECT *, in_progress_days / nullif(sum(in_progress_days) OVER team_month, 0) AS share
FROM booked
WINDOW team_month AS (PARTITION BY team, year_created, month_created)
