WITH trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY customer_code) AS size
    FROM (
        SELECT DISTINCT customer_code,
            substr(bare, unnest(range(1, length(bare) - 1)), 3) AS trigram
        FROM (
            SELECT *, regexp_replace(lower(customer_name), '[^\pL\pN]', '', 'g') AS bare
            FROM directory
        )
    )
)
SELECT a.customer_code AS code_a, b.customer_code AS code_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams AS a JOIN trigrams AS b USING (trigram)
WHERE a.customer_code < b.customer_code
GROUP BY a.customer_code, b.customer_code, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
