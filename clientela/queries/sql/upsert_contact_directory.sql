SELECT customer_code, email, d.customer_name, count(*) AS times_seen,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM contacts JOIN directory AS d USING (customer_code)
WHERE is_valid
GROUP BY ALL
