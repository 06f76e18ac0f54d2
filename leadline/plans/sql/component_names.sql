-- uses: explode_components
SELECT key, component_id, name AS component
FROM explode_components
LEFT JOIN components ON id = component_id
