-- uses: sized_issues
SELECT parent.key AS epic, parent.summary AS epic_name,
       count(child.id) AS children,
       count(child.done) AS finished,
       count(child.id) - count(sp) AS unsized,
       coalesce(sum(sp), 0)::BIGINT AS points,
       coalesce(sum(sp) FILTER (child.done IS NOT NULL), 0)::BIGINT AS finished_points,
       min(child.created) AS first_created,
       if(children = finished, max(child.done), NULL) AS completed_at
FROM issues parent
LEFT JOIN (SELECT * FROM sized_issues WHERE status <> 'Canceled' AND key <> epic) child
    ON child.epic = parent.key
WHERE parent.issue_type = 'Epic'
GROUP BY parent.key, parent.summary
