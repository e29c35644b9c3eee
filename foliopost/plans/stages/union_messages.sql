SELECT account, ucc, investor, kind, to_address, subject, body_html, n_items FROM messages
