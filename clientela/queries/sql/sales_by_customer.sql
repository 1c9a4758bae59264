SELECT row_number() OVER (ORDER BY s.revenue DESC, first_row_id) AS position, customer_code,
    customer_name, line_count, revenue::DOUBLE AS revenue, last_shipped_at, first_row_id
FROM sales_summaries AS s
WHERE year_filter = 'all'
