-- uses: feed_instants
SELECT seq, issue_updates.created AS created_text, instant AS created
FROM issue_updates
LEFT JOIN feed_instants ON text = issue_updates.created
