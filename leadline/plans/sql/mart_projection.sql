-- uses: component_facts
SELECT key, component, team, issue_type, sp, ct_days, lt_days,
       in_progress_days, in_review_days, reporter_review_days, to_do_days
FROM component_facts
