-- uses: component_names
SELECT DISTINCT key, component FROM component_names
