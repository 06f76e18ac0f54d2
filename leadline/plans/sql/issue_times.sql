-- uses: component_facts, user_names, epic_names
SELECT key, component_facts.epic, epic_name, issue_type, assignee, reporter, component, status,
       issue_created, done, sp::DOUBLE AS sp, team,
       week_created, month_created, year_created, year_week_created,
       ct_days, lt_days, in_progress_days, in_review_days, reporter_review_days, to_do_days
FROM component_facts
JOIN user_names USING (key)
JOIN epic_names USING (key)
