SELECT ['account_week', 'account', 'week', 'all'][grouping(account, week_start) + 1] AS level, account, week_start,
    count(*) AS n_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total,
    count(*) FILTER (amount >= 10000) AS n_large,
    CAST(coalesce(sum(amount) FILTER (amount >= 10000), 0) AS DECIMAL(28, 2)) AS large_total
FROM settled_purchases
GROUP BY CUBE (account, week_start)
