SELECT account, ucc, count(*) AS est_rows, CAST(sum(count(*)) OVER (PARTITION BY account) AS BIGINT) AS account_rows
FROM fund_transactions
WHERE trim(ucc, ' ') <> ''
GROUP BY account, ucc
QUALIFY est_rows * 100 >= account_rows
