SELECT account, ucc, investor, product,
    string_agg(concat_ws(' | ', item_no, scheme, amount_text), chr(10) ORDER BY item_no) AS text, count(*) AS n_items
FROM items
GROUP BY account, ucc, investor, product
