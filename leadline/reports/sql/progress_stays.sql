-- uses: logged_stays
SELECT issue_id AS id, created AS began, ended
FROM logged_stays
WHERE to_string = 'In Progress' AND ended > created
