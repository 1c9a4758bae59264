SELECT row_number() OVER (ORDER BY b.backlog DESC, first_row_id) AS position, customer_code,
    customer_name, open_orders, backlog::DOUBLE AS backlog, item_preview
FROM backlog_summaries AS b
WHERE year_filter = 'all'
