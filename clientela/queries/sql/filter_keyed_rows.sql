SELECT row_id, customer_code FROM sales_lines
