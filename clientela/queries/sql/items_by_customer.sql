SELECT customer_code, label,
    row_number() OVER (PARTITION BY customer_code ORDER BY min(row_id)) AS position
FROM open_lines
WHERE label <> ''
GROUP BY customer_code, label
