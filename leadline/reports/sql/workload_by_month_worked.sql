-- uses: progress_stays, component_facts
WITH months AS (
    SELECT *, unnest(range(date_trunc('month', began), ended, INTERVAL 1 MONTH)) AS opens
    FROM progress_stays
)
SELECT team, issue_type, strftime(opens::DATE, '%Y-%m') AS month,
       sum(epoch_us(least(ended, opens + INTERVAL 1 MONTH)) - epoch_us(greatest(began, opens)))
           / 86400e6 AS in_progress_days,
       count(DISTINCT key) AS issues
FROM months
JOIN component_facts USING (id)
WHERE team IS NOT NULL
GROUP BY ALL
