SELECT account, row_pos, row_number() OVER (PARTITION BY account ORDER BY row_pos) - 1 AS row_no,
    order_no, ucc, investor, scheme, amount, txn_date, txn_type
FROM workbook_rows
WHERE is_newest AND report = 'transactions' AND txn_date IS NOT NULL AND amount IS NOT NULL
