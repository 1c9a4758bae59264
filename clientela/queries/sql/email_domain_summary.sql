SELECT split_part(email, '@', 2) AS domain, count(*) AS list_rows,
    count(DISTINCT email) AS addresses, count(DISTINCT customer_code) AS customers,
    count(*) / sum(count(*)) OVER () AS share
FROM mailing_lists
WHERE year_filter = 'all'
GROUP BY domain
