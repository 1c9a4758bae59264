SELECT customer_code, item_preview
FROM backlog_summaries
WHERE year_filter = 'all' AND item_preview <> ''
