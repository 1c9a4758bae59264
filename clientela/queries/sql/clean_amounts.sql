SELECT row_id, quantity::DOUBLE AS quantity, amount::DOUBLE AS amount FROM shipments
