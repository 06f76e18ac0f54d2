WITH RECURSIVE pairs AS (
    SELECT DISTINCT unnest([from_string, to_string]) AS user_key,
                    unnest([to_string, from_string]) AS partner
    FROM changelog
    WHERE field_id = 'assignee' AND from_string <> to_string
),
connected (user_key, member) AS (
    SELECT user_key, user_key FROM pairs
    UNION
    SELECT connected.user_key, partner FROM connected JOIN pairs ON pairs.user_key = member
)
SELECT user_key, min(member) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM pairs WHERE pairs.user_key = connected.user_key) AS partners
FROM connected
GROUP BY user_key
