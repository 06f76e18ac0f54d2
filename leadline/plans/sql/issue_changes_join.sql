-- uses: status_history
SELECT key, from_string, to_string, log_created AS created FROM status_history
