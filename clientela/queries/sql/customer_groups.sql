WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_code AS near, b.customer_code AS far
    FROM usable_addresses AS a JOIN usable_addresses AS b USING (email)
),
reachable (customer_code, other) AS (
    SELECT customer_code, customer_code FROM directory
    UNION
    SELECT customer_code, far FROM reachable JOIN links ON other = near
)
SELECT customer_code, group_code, count(*) OVER same_group AS group_size,
    coalesce(sum(revenue) OVER same_group, 0)::DOUBLE AS group_revenue
FROM (SELECT customer_code, min(other) AS group_code FROM reachable GROUP BY customer_code)
LEFT JOIN (SELECT * FROM sales_summaries WHERE year_filter = 'all') USING (customer_code)
WINDOW same_group AS (PARTITION BY group_code)
