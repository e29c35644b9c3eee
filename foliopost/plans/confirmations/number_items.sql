SELECT account, ucc, investor, kind, item_no, client_pos, row_pos, scheme, amount_text
FROM items
