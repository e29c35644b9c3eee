SELECT account, report, row_pos, row_number() OVER (PARTITION BY path ORDER BY row_pos) - 1 AS row_no
FROM workbook_rows
WHERE is_newest
