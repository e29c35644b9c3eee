SELECT account, row_pos, row_number() OVER (PARTITION BY account ORDER BY row_pos) - 1 AS row_no,
    reg_no, ucc, scheme, installment_amt, submitted_at, start_date, status
FROM workbook_rows
WHERE is_newest AND report = 'sips' AND submitted_at IS NOT NULL
