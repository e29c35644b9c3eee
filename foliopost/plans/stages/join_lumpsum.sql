SELECT account, ucc, client_pos, c.investor, email, mobile, row_pos, order_no, t.investor AS txn_investor, scheme,
    amount, txn_date
FROM transactions t JOIN clients c USING (account, ucc)
