SELECT account, product,
    row_number() OVER (PARTITION BY account, product ORDER BY sum(amount) DESC, scheme_key) AS place,
    scheme_key, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM (
    SELECT *, translate(trim(scheme, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS scheme_key
    FROM feed
)
WHERE is_latest AND is_investment AND in_week AND amount > 0 AND scheme_key <> ''
GROUP BY account, product, scheme_key
QUALIFY place <= 5
