-- uses: sales_efficiency
SELECT year_created, month_created, load_type, percentage FROM sales_efficiency
