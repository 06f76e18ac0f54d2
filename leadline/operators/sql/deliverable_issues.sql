-- uses: sized_issues
SELECT * FROM sized_issues WHERE status <> 'Canceled' AND issue_type NOT IN ('Epic', 'История')
