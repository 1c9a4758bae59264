WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_code) AS item_baskets
    FROM (
        SELECT DISTINCT customer_code, day, item_code
        FROM purchases WHERE item_code <> '' AND day IS NOT NULL
    )
)
SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS baskets,
    a.item_baskets AS baskets_a, b.item_baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_code, day)) FROM members)
        / (a.item_baskets * b.item_baskets) AS lift
FROM members AS a JOIN members AS b USING (customer_code, day)
WHERE a.item_code < b.item_code
GROUP BY a.item_code, b.item_code, a.item_baskets, b.item_baskets
HAVING count(*) >= 3
