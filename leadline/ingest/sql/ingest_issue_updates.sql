-- uses: typed_messages
SELECT seq, op, id, key, created, done, created::DATE AS created_date, verdict FROM typed_messages
