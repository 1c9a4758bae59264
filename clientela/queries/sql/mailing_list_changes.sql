SELECT email, customer_code,
    CASE WHEN o.has_sales IS NULL THEN 'added' WHEN n.has_sales IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.customer_name AS old_name, n.customer_name AS new_name,
    o.has_sales AS old_has_sales, n.has_sales AS new_has_sales,
    o.has_open_orders AS old_has_open_orders, n.has_open_orders AS new_has_open_orders
FROM (SELECT * FROM mailing_lists WHERE year_filter = '2025') AS o
FULL JOIN (SELECT * FROM mailing_lists WHERE year_filter = '2026') AS n USING (email, customer_code)
WHERE old_name IS DISTINCT FROM new_name OR old_has_sales <> new_has_sales
    OR old_has_open_orders <> new_has_open_orders
