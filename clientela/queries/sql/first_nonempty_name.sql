SELECT customer_code, customer_name FROM sales_summaries WHERE year_filter = 'all'
