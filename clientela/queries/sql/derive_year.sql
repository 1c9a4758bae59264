SELECT row_id, year,
    CASE WHEN cell_year IS NOT NULL THEN 'cell' WHEN year IS NOT NULL THEN 'date' ELSE 'none' END
        AS year_source
FROM order_lines
