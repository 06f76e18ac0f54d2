-- uses: booked_rows
SELECT year_created, month_created, load_type, coalesce(sum(effort), 0)::DOUBLE AS in_progress_days
FROM booked_rows
WHERE year_created IS NOT NULL
GROUP BY ALL
