SELECT path, account, report, n_body,
    CAST(nullif(regexp_extract(stated, '^[0-9]{1,18}$'), '') AS BIGINT) AS n_declared,
    CASE WHEN n_declared IS NULL THEN 'no_total' WHEN n_declared = n_body THEN 'match' ELSE 'mismatch' END AS status
FROM (
    SELECT path, account, report, count(*) FILTER (below_header AND NOT in_footer) AS n_body,
        first(cells[2] ORDER BY row_pos) FILTER (in_footer AND cells[1] = 'Total Records') AS stated
    FROM sheet_rows
    WHERE format = 'xls'
    GROUP BY path, account, report
)
