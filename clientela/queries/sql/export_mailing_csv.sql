SELECT email, regexp_replace(customer_code, '\r\n?', chr(10), 'g') AS customer_code,
    regexp_replace(customer_name, '\r\n?', chr(10), 'g') AS customer_name,
    if(has_sales, 'Sì', 'No') AS has_sales, if(has_open_orders, 'Sì', 'No') AS has_open_orders
FROM mailing_lists
WHERE year_filter = 'all'
