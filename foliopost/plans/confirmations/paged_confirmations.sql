SELECT account, ucc, investor, kind, (item_no - 1) // 10 + 1 AS part, last(email ORDER BY item_no) AS to_address,
    greeting || string_agg(item_html, '' ORDER BY item_no) || closing AS body_html, count(*) AS n_items
FROM items
GROUP BY account, ucc, investor, kind, part, greeting, closing
