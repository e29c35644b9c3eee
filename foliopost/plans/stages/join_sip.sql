SELECT account, ucc, client_pos, investor, email, mobile, row_pos, reg_no, scheme, installment_amt, submitted_at,
    start_date, status
FROM sips JOIN clients USING (account, ucc)
