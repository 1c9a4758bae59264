SELECT customer_code, customer_name, line_count, revenue::DOUBLE AS revenue, last_shipped_at
FROM sales_summaries
WHERE year_filter = 'all'
