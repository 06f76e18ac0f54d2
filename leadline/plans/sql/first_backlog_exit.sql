-- uses: logged_stays
SELECT DISTINCT issue_id, created AS cycle_started
FROM logged_stays
WHERE from_string = 'Backlog' AND rank = 1
