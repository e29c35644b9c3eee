SELECT account, order_no, ucc, scheme, amount, txn_date, path AS source_path,
    count(DISTINCT path) OVER same_order AS n_exports, count(DISTINCT amount) OVER same_order > 1 AS restated
FROM workbook_rows
WHERE report = 'transactions' AND trim(order_no, ' ') <> '' AND txn_date IS NOT NULL AND amount IS NOT NULL
WINDOW same_order AS (PARTITION BY account, order_no)
QUALIFY row_number() OVER (same_order ORDER BY mtime DESC, path DESC, row_pos DESC) = 1
