SELECT customer_code,
    sum(if(days BETWEEN 0 AND 30, open_amount, 0))::DOUBLE AS age_0_30,
    sum(if(days BETWEEN 31 AND 90, open_amount, 0))::DOUBLE AS age_31_90,
    sum(if(days BETWEEN 91 AND 365, open_amount, 0))::DOUBLE AS age_91_365,
    sum(if(days > 365, open_amount, 0))::DOUBLE AS age_over_365,
    sum(if(days >= 0, 0, open_amount))::DOUBLE AS age_unknown,
    sum(open_amount)::DOUBLE AS backlog,
    (max(days) FILTER (days >= 0))::INTEGER AS oldest_days
FROM (SELECT *, DATE '2027-01-01' - created_at::DATE AS days FROM open_lines)
GROUP BY customer_code
