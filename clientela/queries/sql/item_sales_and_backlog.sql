WITH lines AS (
    SELECT * FROM (FROM sales_lines UNION ALL BY NAME FROM open_lines) WHERE item_code <> ''
),
descriptions AS (
    SELECT item_code, item_description AS commonest FROM lines WHERE item_description <> ''
    GROUP BY item_code, commonest
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY count(*) DESC, commonest) = 1
)
SELECT item_code, coalesce(commonest, '') AS description,
    count(DISTINCT customer_code) FILTER (NOT is_return) AS buyers,
    sum(if(NOT is_return, quantity, 0))::DOUBLE AS shipped_qty,
    sum(if(is_return, quantity, 0))::DOUBLE AS returned_qty,
    CASE WHEN shipped_qty > 0 THEN returned_qty / shipped_qty END AS return_rate,
    coalesce(sum(net_amount), 0)::DOUBLE AS revenue,
    count(DISTINCT customer_code) FILTER (is_return IS NULL) AS waiting_customers,
    coalesce(sum(open_qty), 0)::DOUBLE AS open_qty,
    coalesce(sum(open_amount), 0)::DOUBLE AS backlog
FROM lines LEFT JOIN descriptions USING (item_code)
GROUP BY item_code, commonest
