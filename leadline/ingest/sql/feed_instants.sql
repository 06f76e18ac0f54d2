WITH texts AS (SELECT created AS text FROM issue_updates UNION SELECT done FROM issue_updates)
SELECT text, try_cast(text AS TIMESTAMPTZ) AS instant
FROM texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
  AND text[1:4] <> '0000'
  AND text[12:13] < '24'
  AND (text LIKE '%Z' OR right(text, 5) <= '18:00')
