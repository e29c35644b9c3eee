SELECT product, row_pos, account, ref_no, received_at + INTERVAL 7 DAY AS deadline
FROM due d
WHERE deadline <= '2024-01-22 09:00:00' AND NOT EXISTS (
    FROM sent_ledger s
    WHERE s.account = d.account AND s.product = d.product AND s.ref_no = d.ref_no
        AND s.sent_at BETWEEN d.received_at - INTERVAL 7 DAY AND d.received_at + INTERVAL 7 DAY
)
