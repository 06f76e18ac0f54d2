-- uses: deliverable_issues, history_totals
SELECT * EXCLUDE (issue_id),
       round_even((epoch_us(done_or_now) - epoch_us(cycle_started)) / 86400e6 * 100, 0) / 100 AS ct_days,
       round_even((epoch_us(done_or_now) - epoch_us(created)) / 86400e6 * 100, 0) / 100 AS lt_days
FROM deliverable_issues
LEFT JOIN history_totals ON issue_id = id
