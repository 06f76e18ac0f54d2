-- uses: booked_rows
SELECT year_created, month_created, coalesce(sum(effort), 0)::DOUBLE AS in_progress_days_month
FROM booked_rows
WHERE year_created IS NOT NULL
GROUP BY ALL
