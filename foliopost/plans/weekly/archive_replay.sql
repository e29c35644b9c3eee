WITH chosen AS (
    SELECT as_of, account, path, is_sound
    FROM sheets, generate_series(TIMESTAMP '2024-01-01 09:00:00', TIMESTAMP '2024-01-22 09:00:00', INTERVAL 7 DAY)
        AS runs (as_of)
    WHERE format = 'xls' AND mtime <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, account, report ORDER BY mtime DESC, path DESC) = 1
),
seen AS (
    SELECT as_of, r.*
    FROM (SELECT * FROM chosen QUALIFY count_if(is_sound) OVER (PARTITION BY as_of, account) = 3)
    JOIN workbook_rows r USING (path)
)
SELECT CAST(as_of AS DATE) AS as_of_date, account, ucc, c.investor,
    CASE WHEN r.report <> 'sips' THEN 'lumpsum' WHEN count(*) = 1 THEN 'sip_single' ELSE 'sip_digest' END AS kind,
    arg_max(c.email, c.row_pos) AS to_address, count(*) AS n_items
FROM seen r JOIN seen c USING (as_of, account, ucc)
WHERE c.report = 'clients' AND trim(ucc, ' ') <> '' AND trim(c.investor, ' ') <> '' AND trim(c.email, ' ') <> ''
    AND (r.submitted_at BETWEEN as_of - INTERVAL 7 DAY AND as_of
        OR r.txn_type = 'Purchase (PIP)' AND r.amount >= 10000
            AND r.txn_date BETWEEN CAST(as_of AS DATE) - 7 AND CAST(as_of AS DATE))
GROUP BY as_of, account, ucc, c.investor, r.report
