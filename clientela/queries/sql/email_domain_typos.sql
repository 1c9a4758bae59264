-- Compares code points: the longer domain must fit the other around one position.
WITH domains AS (
    SELECT split_part(email, '@', 2) AS domain, count(DISTINCT email) AS addresses
    FROM contact_entries WHERE is_valid GROUP BY domain
),
pairs AS (
    SELECT d.domain, d.addresses, c.domain AS suggestion, c.addresses AS suggestion_addresses,
        greatest(length(d.domain), length(c.domain)) AS longer
    FROM domains AS d JOIN domains AS c ON c.addresses >= 3 * d.addresses
    WHERE abs(length(d.domain) - length(c.domain)) <= 1 AND levenshtein(d.domain, c.domain) <= 4
)
SELECT domain, addresses, suggestion, suggestion_addresses
FROM (SELECT *, unnest(range(longer)) AS cut FROM pairs)
WHERE left(domain, cut) = left(suggestion, cut)
    AND right(domain, longer - cut - 1) = right(suggestion, longer - cut - 1)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY suggestion_addresses DESC, suggestion) = 1
