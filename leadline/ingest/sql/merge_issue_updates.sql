-- uses: typed_messages
WITH newest AS (
    SELECT * FROM typed_messages
    WHERE verdict IN ('ok', 'bad_time')
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT * FROM issues WHERE id NOT IN (SELECT id FROM newest)
UNION ALL BY NAME
SELECT * EXCLUDE (seq, op, changed_at, verdict) FROM newest WHERE op = 'upsert'
