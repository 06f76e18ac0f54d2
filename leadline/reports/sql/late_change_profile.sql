WITH deliveries AS (
    SELECT *,
           (epoch_us(loaded_at) - epoch_us(created)) / 3600e6 AS delay_hours,
           max(created) OVER (PARTITION BY issue_id ORDER BY epoch_us(loaded_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM changelog
)
SELECT loaded_at::DATE AS load_date,
       count(*) AS row_count,
       count(*) - count(created) AS untimed_rows,
       count(*) FILTER (delay_hours > 1) AS late_rows,
       max(delay_hours) AS max_delay_hours,
       count(*) FILTER (newest_before > created) AS out_of_order_rows
FROM deliveries
GROUP BY load_date
