-- uses: component_facts
SELECT DISTINCT team, key, issue_type, done, sp, ct_days,
       to_do_days, in_progress_days, in_review_days, reporter_review_days
FROM component_facts
WHERE team IS NOT NULL AND done IS NOT NULL
