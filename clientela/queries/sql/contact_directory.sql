SELECT customer_code, customer_name, coalesce(string_agg(email, ' ' ORDER BY email), '') AS emails,
    email_count, first_row_id
FROM directory LEFT JOIN usable_addresses USING (customer_code)
GROUP BY ALL
