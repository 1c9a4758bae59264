SELECT row_id, customer_code, item_code, price / 10000 AS unit_price, usual / 10000 AS median_price
FROM priced_lines
JOIN (
    SELECT item_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual
    FROM priced_lines WHERE is_purchase GROUP BY item_code HAVING count(*) >= 5
) USING (item_code)
WHERE is_purchase AND (price > 5 * usual OR usual > 5 * price)
