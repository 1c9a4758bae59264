SELECT year_filter::INTEGER AS year, email, customer_code, customer_name, has_sales, has_open_orders
FROM mailing_lists
WHERE year_filter <> 'all'
