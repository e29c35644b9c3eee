SELECT account, ucc, investor, product, to_address FROM messages
