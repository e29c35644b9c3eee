SELECT row_pos, account, ucc, investor, coalesce(investment_amt, '0') AS investment_amt FROM fund_transactions
