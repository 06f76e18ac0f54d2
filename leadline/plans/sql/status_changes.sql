SELECT issue_id, created, from_string, to_string FROM changelog WHERE field_id = 'status'
