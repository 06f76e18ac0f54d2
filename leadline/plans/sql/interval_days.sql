-- uses: tracked_intervals
SELECT *, round_even((epoch_us(ended) - epoch_us(created)) / 86400e6 * 1e4, 0) / 1e4 AS days
FROM tracked_intervals
