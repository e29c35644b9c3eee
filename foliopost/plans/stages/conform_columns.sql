SELECT product, row_pos, account, ucc, ref_no, scheme, event_date, amount_text FROM feed
