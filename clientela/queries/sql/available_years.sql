SELECT year, (row_number() OVER (ORDER BY year DESC))::INTEGER AS position
FROM (SELECT year FROM sales_lines UNION SELECT year FROM open_lines)
WHERE year IS NOT NULL
