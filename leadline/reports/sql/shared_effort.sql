-- uses: progress_by_holder
WITH periods AS (
    SELECT assignee_key, at_us, lead(at_us) OVER (PARTITION BY assignee_key ORDER BY at_us) - at_us AS micros
    FROM (SELECT DISTINCT assignee_key, unnest([from_us, to_us]) AS at_us FROM progress_by_holder)
),
loads AS (
    SELECT id, micros, count(*) OVER (PARTITION BY assignee_key, at_us) AS n
    FROM progress_by_holder
    JOIN periods USING (assignee_key)
    WHERE from_us <= at_us AND at_us < to_us
),
shares AS (SELECT id, sum(micros / n) AS effort, max(n) AS peak FROM loads GROUP BY id)
SELECT id AS issue_id,
       sum(to_us - from_us) / 86400e6 AS in_progress_days,
       sum(if(assignee_key IS NULL, to_us - from_us, 0)) / 86400e6 AS unassigned_days,
       coalesce(effort, 0) / 86400e6 AS effort_days,
       coalesce(peak, 0) AS peak_parallel
FROM progress_by_holder
LEFT JOIN shares USING (id)
GROUP BY id, effort, peak
