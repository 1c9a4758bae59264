SELECT source, coalesce(year::VARCHAR, 'none') AS booked_year,
    coalesce(year(moment)::VARCHAR, 'none') AS date_year, count(*) AS line_count,
    count(DISTINCT customer_code) AS customers, sum(value)::DOUBLE AS amount
FROM (
    SELECT 'sales' AS source, year, shipped_at AS moment, customer_code, net_amount AS value
    FROM sales_lines
    UNION ALL
    SELECT 'orders', year, created_at, customer_code, open_amount FROM open_lines
)
GROUP BY ALL
