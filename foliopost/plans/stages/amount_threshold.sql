SELECT row_pos, account, ucc, order_no, amount, txn_date FROM transactions WHERE amount >= 10000
