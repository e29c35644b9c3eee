SELECT account, ucc, client_pos, investor, email, mobile, row_pos, reg_no, scheme, installment_amt, submitted_at,
    start_date, status, DATE '2024-01-22' AS as_of_date
FROM sips JOIN clients USING (account, ucc)
WHERE in_week
