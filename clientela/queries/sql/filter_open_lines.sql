SELECT row_id, customer_code, open_qty::DOUBLE AS open_qty, open_amount::DOUBLE AS open_amount
FROM order_lines
WHERE open_qty > 0 OR open_amount > 0
