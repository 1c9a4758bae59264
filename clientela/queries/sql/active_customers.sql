SELECT DISTINCT customer_code, has_sales, has_open_orders
FROM mailing_lists
WHERE year_filter = 'all'
