-- uses: finished_by_team
WITH quartiles AS (
    SELECT *,
           quantile_cont(round(ct_days * 100), 0.25) OVER peers AS q1,
           quantile_cont(round(ct_days * 100), 0.75) OVER peers AS q3
    FROM finished_by_team
    WINDOW peers AS (PARTITION BY team, issue_type)
)
SELECT team, key, issue_type, ct_days, (q3 + 1.5 * (q3 - q1)) / 100 AS limit_days
FROM quartiles
WHERE round(ct_days * 100) > q3 + 1.5 * (q3 - q1)
