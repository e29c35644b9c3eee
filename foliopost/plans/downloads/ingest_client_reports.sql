SELECT account, row_pos AS client_pos, row_number() OVER (PARTITION BY account ORDER BY row_pos) - 1 AS row_no,
    ucc, investor, email, mobile
FROM workbook_rows
WHERE is_newest AND report = 'clients'
