SELECT week_start, account, ucc, investor, kind, count(*) AS n_items,
    string_agg(CAST(row_pos AS VARCHAR), ',' ORDER BY item_no) AS row_list
FROM numbered_items
WHERE source = 'feed by week'
GROUP BY week_start, account, ucc, investor, kind
