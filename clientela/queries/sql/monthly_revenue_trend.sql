WITH months AS (
    SELECT customer_code, date_trunc('month', day)::DATE AS month, count(*) AS line_count,
        sum(net_amount) AS revenue
    FROM sales_lines WHERE day IS NOT NULL GROUP BY ALL
)
SELECT customer_code, m.month, m.line_count, m.revenue::DOUBLE AS revenue,
    (sum(e.revenue) FILTER (date_diff('month', e.month, m.month) = 12))::DOUBLE
        AS revenue_year_before,
    (sum(e.revenue) FILTER (date_diff('month', e.month, m.month) BETWEEN 0 AND 11))::DOUBLE
        AS revenue_12_months
FROM months AS m JOIN months AS e USING (customer_code)
GROUP BY ALL
