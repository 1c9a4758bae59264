SELECT email, customer_code, DATE '2027-01-01' - recency_days AS last_purchase,
    recency_days AS idle_days, l.revenue::DOUBLE AS revenue
FROM mailing_lists AS l JOIN buyer_profiles USING (customer_code)
WHERE year_filter = 'all' AND recency_days > 365 AND NOT has_open_orders
