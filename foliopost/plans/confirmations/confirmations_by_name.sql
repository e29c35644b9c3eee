SELECT account, investor, kind, ucc, to_address, body_html, n_items, n_codes
FROM all_messages
WHERE source = 'feed by name'
