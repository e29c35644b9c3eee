SELECT d.account, d.ucc, d.investor, count(*) FILTER (r.report = 'clients') > 0 AS listed_again,
    count(*) FILTER (r.report = 'sips' AND r.is_due) AS n_sips,
    count(*) FILTER (r.report = 'transactions' AND r.is_due) AS n_purchases
FROM current_sheet_rows d LEFT JOIN workbook_rows r ON r.account = d.account AND r.ucc = d.ucc AND r.is_newest
WHERE d.is_skipped AND NOT d.in_footer AND trim(d.ucc, ' ') <> ''
GROUP BY d.account, d.ucc, d.investor
