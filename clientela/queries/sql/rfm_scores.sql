SELECT customer_code, recency_days, purchase_days, p.revenue::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY p.revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyer_profiles AS p
