SELECT email, customer_code, customer_name, has_sales, has_open_orders,
    greatest(first_seen, active_since) AS listed_since
FROM mailing_lists
JOIN (
    SELECT customer_code, min(received_at) AS active_since
    FROM (FROM sales_lines UNION ALL BY NAME FROM open_lines) GROUP BY customer_code
) USING (customer_code)
WHERE year_filter = 'all'
