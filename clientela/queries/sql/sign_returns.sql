SELECT row_id, is_return, amount::DOUBLE AS amount, net_amount::DOUBLE AS net_amount FROM shipments
