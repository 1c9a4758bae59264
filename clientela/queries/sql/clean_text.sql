SELECT row_id, customer_code, order_no, customer_name, item_code, item_description FROM order_lines
