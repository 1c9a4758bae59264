SELECT year_filter,
    count(*) FILTER (has_sales) AS sales_customers,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    count(*) FILTER (has_open_orders) AS backlog_customers,
    coalesce(sum(backlog), 0)::DOUBLE AS backlog,
    coalesce(max(list_size), 0) AS list_rows
FROM (SELECT 'all' AS year_filter UNION SELECT year_filter FROM activity)
LEFT JOIN activity USING (year_filter)
LEFT JOIN (SELECT year_filter, count(*) AS list_size FROM mailing_lists GROUP BY ALL)
    USING (year_filter)
GROUP BY year_filter
