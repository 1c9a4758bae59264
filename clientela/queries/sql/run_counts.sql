SELECT 'directory' AS stage, count(*) AS row_count FROM directory
UNION ALL SELECT 'sales_lines', count(*) FROM sales_lines
UNION ALL SELECT 'open_lines', count(*) FROM open_lines
UNION ALL SELECT 'sales_customers', count(*) FROM sales_summaries WHERE year_filter = '2026'
UNION ALL SELECT 'backlog_customers', count(*) FROM backlog_summaries WHERE year_filter = '2026'
UNION ALL SELECT 'list_rows', count(*) FROM mailing_lists WHERE year_filter = '2026'
