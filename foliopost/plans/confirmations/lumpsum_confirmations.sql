SELECT account, ucc, investor, to_address, subject, body_html, n_items, client_pos
FROM messages
WHERE kind = 'lumpsum'
