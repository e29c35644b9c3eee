SELECT CAST(date_trunc('week', txn_date) AS DATE) AS week_start, CAST(minimum AS BIGINT) AS minimum,
    count(DISTINCT (account, ucc, c.investor)) FILTER (amount >= minimum) AS n_messages,
    count(*) FILTER (amount >= minimum) AS n_items,
    CAST(coalesce(sum(amount) FILTER (amount >= minimum), 0) AS DECIMAL(28, 2)) AS total
FROM transactions JOIN reachable c USING (account, ucc), unnest([1000, 5000, 10000, 25000, 50000, 100000]) m (minimum)
WHERE is_purchase AND txn_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
