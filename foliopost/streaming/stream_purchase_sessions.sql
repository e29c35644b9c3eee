WITH purchases AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY account, ucc ORDER BY received_at) AS gap
    FROM transactions
    WHERE is_purchase AND amount >= 10000 AND trim(ucc, ' ') <> ''
)
SELECT account, ucc, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_items,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY account, ucc ORDER BY received_at) AS basket
    FROM purchases
)
GROUP BY account, ucc, basket
