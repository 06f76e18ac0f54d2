-- uses: history_totals
SELECT * EXCLUDE (cycle_started) FROM history_totals
