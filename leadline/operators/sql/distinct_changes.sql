SELECT DISTINCT issue_id, field_id, from_string, to_string, created FROM changelog
