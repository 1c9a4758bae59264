SELECT email, customer_code, customer_name, if(has_sales, 'Sì', 'No') AS has_sales,
    if(has_open_orders, 'Sì', 'No') AS has_open_orders
FROM mailing_lists
WHERE year_filter = '2026'
