WITH deliveries AS (
    SELECT f.*, s.status FROM feed f LEFT JOIN sip_register s ON f.product = 'sip' AND s.row_pos = f.row_pos
),
told AS (
    SELECT * FROM deliveries
    JOIN (SELECT account, product, ref_no, max(sent_at) AS sent_at FROM sent_ledger GROUP BY ALL)
        USING (account, product, ref_no)
    WHERE received_at <= sent_at
    QUALIFY row_number() OVER (PARTITION BY account, product, ref_no ORDER BY received_at DESC, row_pos DESC) = 1
)
SELECT account, product, ref_no, t.ucc, sent_at, d.received_at AS changed_at, t.amount AS told_amount,
    d.amount AS current_amount, t.status AS told_status, d.status AS current_status
FROM told t JOIN deliveries d USING (account, product, ref_no)
WHERE d.is_latest AND (t.amount IS DISTINCT FROM d.amount OR t.status IS DISTINCT FROM d.status)
