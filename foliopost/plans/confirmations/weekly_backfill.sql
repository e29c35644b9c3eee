SELECT week_start, account, ucc, investor, kind, to_address, n_items, body_html
FROM all_messages
WHERE source = 'feed by week'
