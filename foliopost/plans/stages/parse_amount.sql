SELECT row_pos, investment_amt, amount FROM transactions
