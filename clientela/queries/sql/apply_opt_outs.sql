SELECT email, customer_code, if(min(added_at) IS NULL, 'kept', 'removed') AS status,
    min(added_at) AS removed_at
FROM contacts AS c SEMI JOIN activity USING (customer_code) LEFT JOIN opt_outs USING (email)
WHERE c.is_valid
GROUP BY email, customer_code
HAVING removed_at IS NULL OR removed_at >= TIMESTAMP '2026-01-01'
