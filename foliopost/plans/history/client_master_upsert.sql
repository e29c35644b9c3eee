SELECT account, ucc, last(investor ORDER BY mtime, path, row_pos) AS investor,
    last(email ORDER BY mtime, path, row_pos) AS email, min(mtime) AS first_seen, max(mtime) AS last_seen,
    bool_or(path = newest_path) AS is_listed
FROM workbook_rows
JOIN (
    SELECT account, last(path ORDER BY mtime, path) AS newest_path
    FROM sheets WHERE format = 'xls' AND report = 'clients' AND is_sound GROUP BY account
) USING (account)
WHERE report = 'clients' AND trim(ucc, ' ') <> ''
GROUP BY account, ucc
