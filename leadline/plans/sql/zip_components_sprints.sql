SELECT key, components[position] AS component_id, sprints[position] AS sprint
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(components), len(sprints)))) AS position
    FROM issues
    WHERE project_key = 'BC'
)
