-- uses: distinct_stays
WITH entries AS (
    SELECT issue_id AS id, to_string, min(created) AS entered
    FROM distinct_stays
    WHERE to_string IS NOT NULL
    GROUP BY ALL
),
routes AS (
    SELECT id, string_agg(to_string, ' > ' ORDER BY entered, to_string) AS route FROM entries GROUP BY id
)
SELECT project_key, route, count(*) AS issues,
       count(*) / sum(count(*)) OVER (PARTITION BY project_key) AS share,
       median((epoch_us(done) - epoch_us(created)) / 86400e6) AS median_lead_days
FROM routes
JOIN issues USING (id)
GROUP BY project_key, route
