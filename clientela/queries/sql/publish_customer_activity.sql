SELECT 'year' AS result, year::VARCHAR AS subject, '' AS email
FROM (SELECT year FROM sales_lines UNION SELECT year FROM open_lines) WHERE year IS NOT NULL
UNION ALL BY NAME
SELECT 'sales' AS result, customer_code AS subject, '' AS email, customer_name, line_count,
    revenue::DOUBLE AS revenue, last_shipped_at
FROM sales_summaries WHERE year_filter = '2025'
UNION ALL BY NAME
SELECT 'backlog' AS result, customer_code AS subject, '' AS email, customer_name, open_orders,
    backlog::DOUBLE AS backlog, item_preview
FROM backlog_summaries WHERE year_filter = '2025'
UNION ALL BY NAME
SELECT 'list' AS result, customer_code AS subject, email, customer_name, has_sales, has_open_orders
FROM mailing_lists WHERE year_filter = '2025'
