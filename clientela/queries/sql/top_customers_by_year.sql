SELECT year_filter::INTEGER AS year,
    (row_number() OVER (PARTITION BY year_filter ORDER BY s.revenue DESC, first_row_id))::INTEGER
        AS position,
    customer_code, customer_name, s.revenue::DOUBLE AS revenue,
    s.revenue::DOUBLE / nullif(sum(s.revenue) OVER (PARTITION BY year_filter), 0)::DOUBLE AS share
FROM sales_summaries AS s
WHERE year_filter <> 'all'
QUALIFY position <= 20
