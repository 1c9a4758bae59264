SELECT email, entries, first_added_at, is_valid, count(customer_code) AS customers,
    count(year_filter) AS rows_removed,
    count(year_filter) FILTER (email_count = 0) AS customers_lost
FROM (
    SELECT email, is_valid, count(*) AS entries, min(added_at) AS first_added_at
    FROM opt_outs WHERE email <> '' GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT email, customer_code FROM contacts WHERE is_valid) USING (email)
LEFT JOIN directory USING (customer_code)
LEFT JOIN (SELECT * FROM activity WHERE year_filter = 'all') USING (customer_code)
GROUP BY ALL
