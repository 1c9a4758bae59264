SELECT count(DISTINCT customer_code) AS customers, coalesce(sum(open_amount), 0)::DOUBLE AS backlog
FROM open_lines
