-- uses: monthly_load, monthly_total
SELECT * FROM monthly_load JOIN monthly_total USING (year_created, month_created)
