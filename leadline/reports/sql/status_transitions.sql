-- uses: distinct_stays
SELECT project_key, from_string, to_string,
       count(*) AS moves,
       count(DISTINCT id) AS issues,
       count(*) / sum(count(*)) OVER (PARTITION BY project_key, from_string) AS share,
       median((epoch_us(stay.created) - epoch_us(preceded_at)) / 86400e6) AS median_wait_days
FROM distinct_stays stay
JOIN issues ON id = issue_id
GROUP BY project_key, from_string, to_string
