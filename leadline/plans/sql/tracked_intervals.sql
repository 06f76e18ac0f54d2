-- uses: logged_stays
SELECT issue_id, to_string, created, ended
FROM logged_stays
WHERE to_string IN ('To Do', 'In Progress', 'In Review', 'Reporter Review')
