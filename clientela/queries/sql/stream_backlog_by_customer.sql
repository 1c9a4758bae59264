SELECT customer_code, customer_name, open_orders, backlog::DOUBLE AS backlog, item_preview
FROM backlog_summaries
WHERE year_filter = 'all'
