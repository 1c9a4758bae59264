SELECT row_id, year, customer_code, customer_name, order_no, open_qty::DOUBLE AS open_qty,
    open_amount::DOUBLE AS open_amount, item_code, item_description, created_at
FROM open_lines
