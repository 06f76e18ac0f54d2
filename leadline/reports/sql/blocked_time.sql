-- uses: sized_issues, progress_stays
WITH blocks AS (
    SELECT own.id, own.key, other.key AS blocker, epoch_us(link.created) AS from_us,
           epoch_us(least(own.done_or_now, other.done_or_now)) AS to_us
    FROM changelog link
    JOIN sized_issues own ON own.id = link.issue_id
    JOIN sized_issues other ON other.key = link.to_string AND other.id <> own.id
    WHERE field_id = 'blocked_by' AND from_us < to_us
      AND own.status IS DISTINCT FROM 'Canceled' AND other.status IS DISTINCT FROM 'Canceled'
),
-- The part of each block that no earlier one covers.
fresh AS (
    SELECT id, to_us, greatest(from_us, max(to_us) OVER earlier) AS new_us
    FROM blocks
    WINDOW earlier AS (PARTITION BY id ORDER BY from_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY new_us < to_us
),
waited AS (SELECT id, sum(to_us - new_us) AS waited_us FROM fresh GROUP BY id),
worked AS (
    SELECT id, sum(greatest(least(to_us, epoch_us(ended)) - greatest(new_us, epoch_us(began)), 0)) AS worked_us
    FROM fresh
    JOIN progress_stays USING (id)
    GROUP BY id
)
SELECT key, waited_us / 86400e6 AS blocked_days,
       coalesce(worked_us, 0) / 86400e6 AS blocked_in_progress_days,
       first(blocker ORDER BY from_us - to_us, blocker) AS main_blocker
FROM blocks
JOIN waited USING (id)
LEFT JOIN worked USING (id)
GROUP BY key, waited_us, worked_us
