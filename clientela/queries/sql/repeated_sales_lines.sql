SELECT min(row_id) AS first_row_id, customer_code, count(*) AS line_count,
    count(DISTINCT received_at) AS deliveries,
    count(*) FILTER (received_at > first_received) AS excess_lines,
    (sum(net_amount) FILTER (received_at > first_received))::DOUBLE AS excess_revenue
FROM (
    SELECT *, min(received_at) OVER (
        PARTITION BY customer_code, shipped_at, is_return, item_code, item_description,
            quantity, amount
    ) AS first_received
    FROM sales_lines
)
GROUP BY customer_code, shipped_at, is_return, item_code, item_description, quantity, amount
HAVING deliveries > 1
