-- uses: progress_stays, component_facts
WITH stays AS (
    SELECT team, began, ended
    FROM progress_stays
    JOIN (SELECT DISTINCT id, team FROM component_facts WHERE team IS NOT NULL) USING (id)
),
events AS (
    SELECT team, began AS moment, 1 AS step FROM stays
    UNION ALL
    SELECT team, ended, -1 FROM stays
    UNION ALL
    SELECT team, unnest(range(date_trunc('month', min(began)), max(ended), INTERVAL 1 MONTH)), 0
    FROM stays
    GROUP BY team
),
loads AS (
    SELECT team, strftime(moment::DATE, '%Y-%m') AS month,
           (sum(step) OVER (PARTITION BY team ORDER BY moment))::BIGINT AS peak_issues,
           moment AS peak_at
    FROM events
)
SELECT * FROM loads
WHERE peak_issues > 0
QUALIFY row_number() OVER (PARTITION BY team, month ORDER BY peak_issues DESC, peak_at) = 1
