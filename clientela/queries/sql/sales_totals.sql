SELECT count(DISTINCT customer_code) AS customers, coalesce(sum(net_amount), 0)::DOUBLE AS revenue
FROM sales_lines
