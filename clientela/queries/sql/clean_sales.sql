SELECT row_id, year, customer_code, customer_name, is_return, amount::DOUBLE AS amount,
    net_amount::DOUBLE AS net_amount, shipped_at
FROM sales_lines
