SELECT account, product,
    CASE WHEN is_due THEN CASE WHEN sends IS NULL THEN 'unsent' WHEN sends = 1 THEN 'once' ELSE 'repeated' END
         WHEN NOT is_due THEN 'not_due' ELSE 'unknown' END AS state,
    count(*) AS n_items, CAST(coalesce(sum(sends), 0) AS BIGINT) AS n_sends
FROM (SELECT account, product, ref_no, bool_or(is_due) AS is_due FROM feed GROUP BY ALL)
FULL JOIN (SELECT account, product, ref_no, count(*) AS sends FROM sent_ledger GROUP BY ALL)
    USING (account, product, ref_no)
WHERE is_due OR sends > 0
GROUP BY account, product, state
