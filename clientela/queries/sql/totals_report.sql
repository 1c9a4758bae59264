WITH totals AS (
    SELECT year_filter, count(revenue) AS buying, count(backlog) AS waiting,
        coalesce(sum(revenue), 0) AS sold, coalesce(sum(backlog), 0) AS awaited,
        coalesce(sum(email_count), 0)::BIGINT AS listed
    FROM (SELECT 'all' AS year_filter UNION SELECT year_filter FROM activity)
    LEFT JOIN activity USING (year_filter)
    LEFT JOIN directory USING (customer_code)
    GROUP BY year_filter
)
SELECT row_number() OVER (ORDER BY TRY_CAST(year_filter AS INTEGER) DESC NULLS FIRST) AS position,
    if(year_filter = 'all', 'tutti gli anni', 'anno ' || year_filter) AS periodo,
    counts[1] AS clienti_con_acquisti, euros[1] AS fatturato_totale,
    counts[2] AS clienti_con_ordini_aperti, euros[2] AS backlog_totale,
    counts[3] AS indirizzi_email
FROM (
    SELECT year_filter,
        [replace(format('{:,}', n), ',', '.') FOR n IN [buying, waiting, listed]] AS counts,
        [
            if(x < 0, '-', '')
                || replace(format('{:,}', floor(round(abs(x), 2))::HUGEINT), ',', '.')
                || ',' || right(round(x, 2)::VARCHAR, 2) || chr(160) || '€'
            FOR x IN [sold, awaited]
        ] AS euros
    FROM totals
)
