WITH moments (is_now, moment) AS (
    VALUES (true, TIMESTAMPTZ '2024-03-01 12:00:00+00'), (false, TIMESTAMPTZ '2023-09-03 12:00:00+00')
),
waiting AS (
    SELECT *,
           (epoch_us(moment) - epoch_us(created)) / 86400e6 AS age_days,
           len([start FOR start IN [0, 1, 3, 7, 14, 30, 60, 120, 240] IF age_days >= start]) AS band
    FROM issues
    JOIN moments ON created IS NULL OR created <= moment
    WHERE done > moment OR done IS NULL AND coalesce(status NOT IN ('Done', 'Canceled'), true)
),
outcomes AS (
    SELECT band, count(*) AS seen, count(*) FILTER (done <= '2024-03-01 12:00:00+00') AS finished
    FROM waiting
    WHERE NOT is_now
    GROUP BY band
)
SELECT key, project_key, status, age_days, coalesce(seen, 0) AS precedents, 1 - finished / seen AS risk
FROM waiting
LEFT JOIN outcomes USING (band)
WHERE is_now
