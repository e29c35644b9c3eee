SELECT account, reg_no, path, mtime AS seen_at,
    lag(status) OVER (PARTITION BY account, reg_no ORDER BY mtime, path) AS old_status, status AS new_status
FROM (
    SELECT * FROM workbook_rows
    WHERE report = 'sips' AND trim(reg_no, ' ') <> '' AND trim(status, ' ') <> ''
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY path, reg_no)
)
QUALIFY old_status IS DISTINCT FROM new_status
