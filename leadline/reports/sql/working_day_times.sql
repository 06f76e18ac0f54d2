-- uses: measured_issues
WITH spans AS (
    SELECT key, unnest(['lead', 'cycle']) AS kind,
           epoch_us(unnest([created, cycle_started])) AS a, epoch_us(done_or_now) AS b
    FROM measured_issues
    WHERE project_key = 'BC'
),
days AS (
    SELECT epoch_us(dt::TIMESTAMP) AS opens, opens + 86400000000 AS closes
    FROM work_calendar
    WHERE day_type = 'working'
),
overlaps_by_day AS (
    SELECT key, kind,
           sign(b - a) * if(opens IS NULL, 0,
                            least(closes, greatest(a, b)) - greatest(opens, least(a, b))) AS micros
    FROM spans
    LEFT JOIN days ON opens < greatest(a, b) AND closes > least(a, b)
)
SELECT key,
       sum(micros) FILTER (kind = 'lead') / 86400e6 AS lt_work_days,
       sum(micros) FILTER (kind = 'cycle') / 86400e6 AS ct_work_days
FROM overlaps_by_day
GROUP BY key
