WITH RECURSIVE links AS (
    SELECT DISTINCT blocked.key, blocker.key AS blocker
    FROM changelog
    JOIN issues blocked ON blocked.id = issue_id
    JOIN issues blocker ON blocker.key = to_string
    WHERE field_id = 'blocked_by' AND blocked.id <> blocker.id
),
chains (key, trail) AS (
    SELECT key, [blocker] FROM links WHERE blocker NOT IN (SELECT key FROM links)
    UNION ALL
    SELECT links.key, list_append(trail, blocker)
    FROM chains
    JOIN links ON blocker = chains.key
    WHERE NOT list_contains(trail, links.key)
),
nearest AS (
    SELECT key, min({hops: len(trail)::INT, source_key: trail[1]}) AS best FROM chains GROUP BY key
)
SELECT key, count(*) AS blockers, best.hops, best.source_key
FROM links
LEFT JOIN nearest USING (key)
GROUP BY key, best
