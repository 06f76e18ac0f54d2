-- uses: component_facts
WITH old_stays AS (
    SELECT *,
           lead(epoch_us(created)) OVER (PARTITION BY issue_id ORDER BY created, from_string, to_string)
               - epoch_us(created) AS micros,
           coalesce(round_even(micros / 86400e6 * 1e4, 0), 0) / 1e4 AS days
    FROM changelog
    WHERE field_id = 'status' AND loaded_at < '2024-02-01'
),
old_totals AS (
    SELECT issue_id AS id,
           min(created) FILTER (from_string = 'Backlog') AS old_start,
           [sum(days) FILTER (to_string = 'In Progress'), sum(days) FILTER (to_string = 'In Review'),
            sum(days) FILTER (to_string = 'Reporter Review'), sum(days) FILTER (to_string = 'To Do')]
               AS old_days
    FROM old_stays
    GROUP BY issue_id
),
pairs AS (
    SELECT key, component,
           unnest(['ct_days', 'in_progress_days', 'in_review_days', 'reporter_review_days',
                   'to_do_days']) AS metric,
           unnest(list_prepend(
               round_even((epoch_us(done_or_now) - epoch_us(old_start)) / 86400e6 * 100, 0) / 100,
               old_days)) AS old_value,
           unnest([ct_days, in_progress_days, in_review_days, reporter_review_days, to_do_days])
               AS new_value
    FROM component_facts
    LEFT JOIN old_totals USING (id)
)
SELECT * FROM pairs
WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(old_value - new_value) > 0.00005
