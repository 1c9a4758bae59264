SELECT position, email, customer_code, customer_name, has_sales, has_open_orders
FROM mailing_lists
WHERE year_filter = 'all'
