SELECT o.account, o.order_no, o.ucc, o.amount, count(h.amount) AS n_earlier,
    list(h.amount ORDER BY h.amount)[(count(h.amount) + 1) // 2] AS usual_amount,
    n_earlier >= 5 AND o.amount >= 10 * CAST(usual_amount AS DECIMAL(28, 2)) AS is_unusual
FROM settled_purchases o
LEFT JOIN settled_purchases h ON h.account = o.account AND h.ucc = o.ucc AND h.txn_date < o.txn_date
WHERE o.in_week AND o.amount >= 10000 AND trim(o.ucc, ' ') <> ''
GROUP BY o.account, o.order_no, o.ucc, o.amount
