SELECT customer_code, item_code, count(*) AS purchase_days,
    (list(gap ORDER BY gap NULLS LAST)[count(*) // 2])::INTEGER AS median_gap,
    max(day) AS last_purchase,
    DATE '2027-01-01' - last_purchase > median_gap AND max(on_order) IS NULL AS overdue
FROM (
    SELECT customer_code, item_code, day,
        day - lag(day) OVER (PARTITION BY customer_code, item_code ORDER BY day) AS gap
    FROM purchases WHERE item_code <> '' AND day < DATE '2027-01-01'
    GROUP BY customer_code, item_code, day
)
LEFT JOIN (SELECT customer_code, item_code, count(*) AS on_order FROM open_lines GROUP BY ALL)
    USING (customer_code, item_code)
GROUP BY customer_code, item_code
HAVING count(*) >= 3
