-- uses: feed_instants
SELECT DISTINCT u.* REPLACE (c.instant AS created, d.instant AS done),
       CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
            WHEN id IS NULL THEN 'no_id'
            WHEN u.created IS NOT NULL AND c.instant IS NULL THEN 'bad_time'
            WHEN u.done IS NOT NULL AND d.instant IS NULL THEN 'bad_time'
            ELSE 'ok'
       END AS verdict
FROM issue_updates u
LEFT JOIN feed_instants c ON c.text = u.created
LEFT JOIN feed_instants d ON d.text = u.done
