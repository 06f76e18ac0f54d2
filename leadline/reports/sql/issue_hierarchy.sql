WITH RECURSIVE placed (key, done, ancestors) AS (
    SELECT key, done, []::VARCHAR[] FROM issues WHERE epic IS NULL OR epic NOT IN (SELECT key FROM issues)
    UNION ALL
    SELECT issues.key, issues.done, list_append(ancestors, placed.key)
    FROM placed
    JOIN issues ON epic = placed.key
),
sizes AS (
    SELECT ancestor AS key, count(*) AS beneath, count(*) - count(done) AS open_beneath
    FROM (SELECT unnest(ancestors) AS ancestor, done FROM placed)
    GROUP BY ancestor
),
rooted AS (
    SELECT key, coalesce(ancestors[1], key) AS root_key, len(ancestors)::INT AS depth,
           coalesce(beneath, 0) AS descendants, coalesce(open_beneath, 0) AS open_descendants
    FROM placed
    LEFT JOIN sizes USING (key)
)
SELECT key, root_key, depth, descendants, open_descendants FROM issues LEFT JOIN rooted USING (key)
