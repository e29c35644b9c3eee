SELECT account, ucc, client_pos, row_pos, amount
FROM transactions JOIN clients USING (account, ucc)
WHERE in_week AND is_purchase
QUALIFY row_number() OVER (PARTITION BY account ORDER BY client_pos, row_pos) > 1 OR amount IS DISTINCT FROM 0
