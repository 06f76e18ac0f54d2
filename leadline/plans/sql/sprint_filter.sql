-- uses: zip_components_sprints
SELECT * FROM zip_components_sprints WHERE sprint = 'Core.S10'
