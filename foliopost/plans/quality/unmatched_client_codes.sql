WITH loose AS (
    SELECT ucc,
        ltrim(translate(trim(ucc, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') AS form
    FROM (SELECT ucc FROM feed UNION SELECT ucc FROM clients)
),
unmatched AS (
    SELECT account, ucc, form, count(*) FILTER (product = 'sip') AS n_sips,
        count(*) FILTER (product = 'lumpsum') AS n_transactions
    FROM feed JOIN loose USING (ucc) ANTI JOIN clients USING (account, ucc)
    WHERE trim(ucc, ' ') <> ''
    GROUP BY account, ucc, form
)
SELECT account, u.ucc, n_sips, n_transactions, count(DISTINCT c.ucc) AS n_candidates,
    CASE WHEN n_candidates = 1 THEN min(c.ucc) END AS suggested_ucc
FROM unmatched u LEFT JOIN (SELECT * FROM clients JOIN loose USING (ucc)) c USING (account, form)
GROUP BY account, u.ucc, n_sips, n_transactions
