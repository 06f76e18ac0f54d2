SELECT *,
       CASE WHEN list_has_any(labels, ['XL', 'xl']) THEN 8
            WHEN list_has_any(labels, ['L', 'l']) THEN 5
            WHEN list_has_any(labels, ['M', 'm']) THEN 3
            WHEN list_has_any(labels, ['S', 's']) THEN 2
            WHEN list_has_any(labels, ['XS', 'xs']) THEN 1
       END AS sp,
       coalesce(done, TIMESTAMPTZ '2024-03-01 12:00:00+00') AS done_or_now
FROM issues
