-- uses: deliverable_issues
WITH aged AS (
    SELECT project_key, issue_type, done,
           (epoch_us(done_or_now) - epoch_us(created)) // 86400000000 AS age_days
    FROM deliverable_issues
    WHERE done_or_now >= created
),
steps AS (
    SELECT project_key, issue_type, age_days, count(*) AS finished,
           (SELECT count(*) FROM aged other
            WHERE other.project_key = own.project_key AND other.issue_type = own.issue_type
              AND other.age_days >= own.age_days) AS at_risk
    FROM aged own
    WHERE done IS NOT NULL
    GROUP BY project_key, issue_type, age_days
)
SELECT *,
       product(1 - finished / at_risk) OVER (PARTITION BY project_key, issue_type ORDER BY age_days)
           AS still_open
FROM steps
