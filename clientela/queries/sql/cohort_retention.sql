WITH members AS (
    SELECT customer_code, date_trunc('quarter', min(day))::DATE AS cohort
    FROM purchases WHERE day IS NOT NULL GROUP BY customer_code
)
SELECT cohort,
    (year(day) * 4 + quarter(day) - year(cohort) * 4 - quarter(cohort))::INTEGER AS quarters_since,
    count(DISTINCT customer_code) AS customers, cohort_size, customers / cohort_size AS retention
FROM purchases
JOIN members USING (customer_code)
JOIN (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort) USING (cohort)
WHERE day IS NOT NULL
GROUP BY cohort, quarters_since, cohort_size
