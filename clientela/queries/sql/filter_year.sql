SELECT row_id, year, customer_code, customer_name, net_amount::DOUBLE AS net_amount
FROM sales_lines
WHERE year = 2026
