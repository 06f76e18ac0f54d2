-- uses: progress_stays, field_history
WITH holders AS (
    SELECT issue_id AS id, value AS assignee_key, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM field_history
    WHERE field_id = 'assignee'
    UNION ALL
    SELECT issue_id, NULL, '-infinity'::TIMESTAMPTZ,
           coalesce(min(valid_from) FILTER (field_id = 'assignee'), 'infinity')
    FROM field_history
    GROUP BY issue_id
)
SELECT id, assignee_key,
       epoch_us(greatest(began, valid_from)) AS from_us, epoch_us(least(ended, valid_to)) AS to_us
FROM progress_stays
JOIN holders USING (id)
WHERE least(ended, valid_to) > greatest(began, valid_from)
