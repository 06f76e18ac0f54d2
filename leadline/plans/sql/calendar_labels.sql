-- uses: timestamps_to_dates
SELECT key, created AS issue_created,
       strftime(created, '%U') AS week_created,
       strftime(created, '%m') AS month_created,
       strftime(created, '%Y') AS year_created,
       strftime(created, '%Y-%U') AS year_week_created
FROM timestamps_to_dates
