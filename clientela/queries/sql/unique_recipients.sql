SELECT email, count(*) AS customers,
    first(customer_code ORDER BY revenue DESC, first_row_id) AS customer_code,
    first(customer_name ORDER BY revenue DESC, first_row_id) AS customer_name,
    bool_or(has_sales) AS has_sales, bool_or(has_open_orders) AS has_open_orders
FROM mailing_lists
WHERE year_filter = 'all'
GROUP BY email
