WITH listed AS (
    SELECT account, ucc, client_pos, nullif(investor, '') AS investor, nullif(email, '') AS email,
        nullif(mobile, '') AS mobile
    FROM clients
)
SELECT c.*, row_pos, reg_no, nullif(scheme, '') AS scheme, nullif(installment_amt, '') AS installment_amt, submitted_at,
    nullif(start_date, '') AS start_date, nullif(status, '') AS status
FROM sips JOIN listed c USING (account, ucc)
WHERE in_week
UNION ALL BY NAME
SELECT c.*, row_pos, order_no, nullif(t.investor, '') AS txn_investor, nullif(scheme, '') AS scheme, amount, txn_date
FROM transactions t JOIN listed c USING (account, ucc)
WHERE in_week AND is_purchase AND amount IS NOT NULL
