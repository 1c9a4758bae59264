SELECT row_number() OVER (ORDER BY revenue DESC, first_row_id) AS position,
    customer_code AS codice, customer_name AS ragione_sociale,
    replace(format('{:,}', line_count), ',', '.') AS spedizioni,
    if(revenue < 0, '-', '') || replace(format('{:,}', cents // 100), ',', '.')
        || format(',{:02d}', cents % 100) || chr(160) || '€' AS fatturato,
    coalesce(strftime(last_shipped_at, '%d/%m/%Y'), '') AS ultimo_acquisto
FROM (SELECT *, (round(abs(revenue), 2) * 100)::HUGEINT AS cents FROM sales_summaries)
WHERE year_filter = '2026'
