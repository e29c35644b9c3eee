SELECT account, ucc, investor, kind, item_no, item_html FROM items
