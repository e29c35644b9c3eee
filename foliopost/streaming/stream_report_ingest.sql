SELECT s.path, s.account, s.report, CASE WHEN is_sound THEN 'loaded' ELSE 'quarantined' END AS status,
    count(row_pos) AS n_rows, count(DISTINCT ucc) FILTER (trim(ucc, ' ') <> '') AS n_codes
FROM sheets s LEFT JOIN data_rows r USING (path)
WHERE s.format = 'csv'
GROUP BY s.path, s.account, s.report, is_sound
