WITH sightings AS (
    SELECT customer_code, 0 AS source, row_id, customer_name, received_at FROM contacts
    UNION ALL SELECT customer_code, 1, row_id, customer_name, received_at FROM sales_lines
    UNION ALL SELECT customer_code, 2, row_id, customer_name, received_at FROM open_lines
), entries AS (
    SELECT email, customer_code, min(received_at) AS known_since, min(left_at) AS left_at
    FROM contacts
    LEFT JOIN (SELECT email, min(added_at) AS left_at FROM opt_outs GROUP BY email) USING (email)
    WHERE status IN ('usable', 'suppressed') GROUP BY ALL
), moments AS (
    SELECT customer_code, received_at AS moment FROM sightings
    UNION SELECT customer_code, known_since FROM entries
    UNION SELECT customer_code, left_at FROM entries
), states AS (
    SELECT customer_code, moment, {
        'customer_name': coalesce(
            arg_min(customer_name, (source, row_id)) FILTER (customer_name <> ''), ''),
        'has_sales': bool_or(source = 1), 'has_open_orders': bool_or(source = 2)} AS state
    FROM moments JOIN sightings USING (customer_code)
    WHERE received_at <= moment GROUP BY customer_code, moment
), changes AS (
    SELECT email, customer_code, moment,
        CASE WHEN (state.has_sales OR state.has_open_orders) AND known_since <= moment
            AND (left_at IS NULL OR moment < left_at) THEN state END AS listed
    FROM entries JOIN states USING (customer_code)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY email, customer_code ORDER BY moment)
)
SELECT email, customer_code, moment AS valid_from, lead(moment) OVER in_turn AS valid_to,
    listed.customer_name, listed.has_sales, listed.has_open_orders,
    CASE WHEN lead(listed) OVER in_turn IS NOT NULL THEN 'changed'
        WHEN valid_to IS NOT NULL THEN 'suppressed' END AS ended_by
FROM changes
WINDOW in_turn AS (PARTITION BY email, customer_code ORDER BY moment)
QUALIFY listed IS NOT NULL
