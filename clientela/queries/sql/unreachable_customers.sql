SELECT customer_code,
    CASE WHEN count(row_id) = 0 THEN 'not_in_directory' WHEN bool_or(is_valid) THEN 'suppressed'
        WHEN bool_or(email <> '') THEN 'invalid' ELSE 'no_address' END AS reason,
    coalesce(max(revenue), 0)::DOUBLE AS revenue, coalesce(max(backlog), 0)::DOUBLE AS backlog
FROM activity
ANTI JOIN usable_addresses USING (customer_code)
LEFT JOIN contacts USING (customer_code)
WHERE year_filter = 'all'
GROUP BY customer_code
