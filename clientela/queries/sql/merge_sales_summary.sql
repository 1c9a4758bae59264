SELECT coalesce(year::VARCHAR, 'none') AS booked_year, customer_code,
    coalesce(arg_min(customer_name, row_id) FILTER (customer_name <> ''), '') AS customer_name,
    count(*) AS line_count, sum(net_amount)::DOUBLE AS revenue, max(shipped_at) AS last_shipped_at,
    min(row_id) AS first_row_id
FROM sales_lines
GROUP BY year, customer_code
