SELECT row_id, shipped_at FROM shipments
