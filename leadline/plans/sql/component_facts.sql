-- uses: all_project_facts
SELECT * FROM all_project_facts WHERE project_key = 'BC'
