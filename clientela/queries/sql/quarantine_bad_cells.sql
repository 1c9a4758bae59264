SELECT source, row_id, name AS column_name,
    CASE
        WHEN key_text = '' THEN CASE WHEN name = 'customer_code' THEN 'no_customer' END
        WHEN name IN ('ship_date', 'order_date') THEN CASE
            WHEN moment IS NULL THEN 'unreadable_date'
            WHEN day(moment) <> written_day OR month(moment) <> written_month THEN 'rolled_date' END
        WHEN name IN ('quantity', 'amount', 'open_qty', 'open_amount') THEN CASE
            WHEN number IS NULL THEN 'unreadable_number'
            WHEN regexp_matches(trimmed, '[.][0-9]{1,2}$') THEN 'decimal_dot' END
    END AS reason,
    key_text AS raw_value
FROM read_cells
WHERE source IN ('shipment_rows', 'order_rows') AND reason IS NOT NULL
