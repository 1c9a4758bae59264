SELECT year_filter, customer_code, sales_name, line_count, revenue::DOUBLE AS revenue,
    last_shipped_at, order_name, open_orders, backlog::DOUBLE AS backlog
FROM activity
