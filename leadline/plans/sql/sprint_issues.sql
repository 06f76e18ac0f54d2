-- uses: sprint_filter
SELECT key, status, done, labels, component_id, sprint, components.name AS component_name
FROM sprint_filter
JOIN issues USING (key)
LEFT JOIN components ON components.id = component_id
