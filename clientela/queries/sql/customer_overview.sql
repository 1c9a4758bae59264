SELECT customer_code,
    coalesce(nullif(customer_name, ''), nullif(sales_name, ''), order_name, '') AS customer_name,
    first_row_id IS NOT NULL AS in_directory, coalesce(email_count, 0) AS email_count,
    coalesce(purchased, 0)::DOUBLE AS purchased, coalesce(returned, 0)::DOUBLE AS returned,
    coalesce(revenue, 0)::DOUBLE AS revenue, first_purchase, last_purchase,
    coalesce(open_orders, 0) AS open_orders, coalesce(backlog, 0)::DOUBLE AS backlog
FROM directory
FULL JOIN (SELECT * FROM activity WHERE year_filter = 'all') USING (customer_code)
LEFT JOIN (
    SELECT customer_code,
        sum(amount) FILTER (NOT is_return) AS purchased, sum(amount) FILTER (is_return) AS returned,
        min(day) FILTER (NOT is_return) AS first_purchase,
        max(day) FILTER (NOT is_return) AS last_purchase
    FROM sales_lines GROUP BY customer_code
) USING (customer_code)
