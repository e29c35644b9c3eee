SELECT account, ucc, week_start, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(28, 2)) AS total,
    max(amount) AS largest, count(DISTINCT scheme) FILTER (trim(scheme, ' ') <> '') AS n_schemes
FROM settled_purchases
WHERE trim(ucc, ' ') <> ''
GROUP BY account, ucc, week_start
HAVING total >= 10000 AND largest < 10000
