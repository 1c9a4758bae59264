SELECT row_number() OVER (ORDER BY s.revenue DESC, first_row_id) AS position, customer_code,
    revenue::DOUBLE AS revenue
FROM sales_summaries AS s
WHERE year_filter = '2026'
