SELECT customer_code, lower(customer_name) AS folded_name,
    count(*) FILTER (source = 'contacts') AS contact_count,
    count(*) FILTER (source = 'sales') AS sales_count,
    count(*) FILTER (source = 'orders') AS order_count
FROM (
    SELECT 'contacts' AS source, customer_code, customer_name FROM contacts
    UNION ALL SELECT 'sales', customer_code, customer_name FROM sales_lines
    UNION ALL SELECT 'orders', customer_code, customer_name FROM open_lines
)
WHERE customer_name <> ''
GROUP BY customer_code, folded_name
QUALIFY count(*) OVER (PARTITION BY customer_code) > 1
