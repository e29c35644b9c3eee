SELECT account, product, ref_no, min(sent_at) AS first_sent_at, count(*) AS n_sends, false AS is_new
FROM sent_ledger
GROUP BY account, product, ref_no
UNION ALL
SELECT DISTINCT account, product, ref_no, TIMESTAMP '2024-01-29 09:00:00', 1, true
FROM due SEMI JOIN reachable USING (account, ucc) ANTI JOIN sent_ledger USING (account, product, ref_no)
