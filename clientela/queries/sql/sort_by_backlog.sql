SELECT row_number() OVER (ORDER BY b.backlog DESC, first_row_id) AS position, customer_code,
    backlog::DOUBLE AS backlog
FROM backlog_summaries AS b
WHERE year_filter = '2026'
