SELECT o.row_id, o.customer_code, o.item_code, o.price / 10000 AS order_price,
    s.row_id AS sale_row_id, s.price / 10000 AS last_price,
    (o.price - s.price) / 10000 AS price_change
FROM (SELECT * FROM priced_lines WHERE NOT is_purchase AND moment IS NOT NULL) AS o
LEFT JOIN (SELECT * FROM priced_lines WHERE is_purchase) AS s
    ON s.customer_code = o.customer_code AND s.item_code = o.item_code AND s.moment <= o.moment
QUALIFY row_number() OVER (PARTITION BY o.row_id ORDER BY s.moment DESC, s.row_id DESC) = 1
