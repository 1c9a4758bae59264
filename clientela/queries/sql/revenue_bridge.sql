WITH yearly AS (
    SELECT customer_code, year::BIGINT AS year, sum(net_amount) AS revenue
    FROM sales_lines WHERE year IS NOT NULL GROUP BY ALL
)
SELECT year::INTEGER AS year,
    CASE WHEN a.revenue IS NULL THEN 'lost'
        WHEN b.revenue IS NULL THEN if(first_year < year, 'returning', 'new')
        WHEN a.revenue > b.revenue THEN 'up' WHEN a.revenue < b.revenue THEN 'down'
        ELSE 'flat' END AS movement,
    count(*) AS customers, coalesce(sum(b.revenue), 0)::DOUBLE AS revenue_before,
    coalesce(sum(a.revenue), 0)::DOUBLE AS revenue_after
FROM yearly AS a
FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS b USING (customer_code, year)
JOIN (SELECT customer_code, min(year) AS first_year FROM yearly GROUP BY ALL) USING (customer_code)
WHERE year IN (SELECT year FROM yearly INTERSECT SELECT year + 1 FROM yearly)
GROUP BY ALL
