SELECT customer_code, coalesce(a.has_sales, false) AS has_sales,
    coalesce(a.has_open_orders, false) AS has_open_orders,
    year_filter IS NOT NULL AND email_count > 0 AS is_listed,
    coalesce(nullif(d.customer_name, ''), nullif(sales_name, ''), order_name, '') AS customer_name,
    CASE WHEN d.customer_name <> '' THEN 'directory' WHEN sales_name <> '' THEN 'sales'
        WHEN order_name <> '' THEN 'orders' ELSE 'none' END AS name_source
FROM directory AS d
LEFT JOIN (SELECT * FROM activity WHERE year_filter = '2026') AS a USING (customer_code)
