SELECT account, ucc, client_pos, c.investor, email, mobile, row_pos, order_no, t.investor AS txn_investor, scheme,
    amount, txn_date, DATE '2024-01-22' AS as_of_date
FROM transactions t JOIN clients c USING (account, ucc)
WHERE in_week AND is_purchase AND amount IS NOT NULL
