SELECT account, ucc, investor, product, list(client_pos ORDER BY item_no) AS client_positions,
    list(row_pos ORDER BY item_no) AS row_positions, list(scheme ORDER BY item_no) AS schemes
FROM items
GROUP BY account, ucc, investor, product
