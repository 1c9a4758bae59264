SELECT row_number() OVER (ORDER BY b.backlog DESC, first_row_id) AS position,
    customer_code AS codice, customer_name AS ragione_sociale,
    replace(format('{:,}', open_orders), ',', '.') AS ordini_aperti,
    if(b.backlog < 0, '-', '') || replace(format('{:,}', cents // 100), ',', '.')
        || format(',{:02d}', cents % 100) || chr(160) || '€' AS backlog,
    item_preview AS articoli
FROM (SELECT *, (round(abs(backlog), 2) * 100)::HUGEINT AS cents FROM backlog_summaries) AS b
WHERE year_filter = '2026'
