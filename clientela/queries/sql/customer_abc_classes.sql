SELECT customer_code, position, own::DOUBLE AS revenue,
    reached::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (reached - own) * 100 < total * 80 THEN 'A'
        WHEN (reached - own) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT customer_code, revenue AS own, row_number() OVER best_first AS position,
        sum(revenue) OVER best_first AS reached, sum(revenue) OVER () AS total
    FROM sales_summaries WHERE year_filter = 'all' AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, first_row_id)
)
