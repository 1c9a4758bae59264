SELECT day AS ship_day, count(*) AS line_count, count(*) FILTER (is_return) AS return_count,
    sum(net_amount)::DOUBLE AS revenue, count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(net_amount) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, received_at::DATE - day > 14 AS is_late FROM sales_lines)
WHERE day IS NOT NULL
GROUP BY day
