SELECT row_id, customer_code, label FROM open_lines
