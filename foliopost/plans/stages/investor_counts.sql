SELECT account, ucc, investor, product, n_items FROM messages
