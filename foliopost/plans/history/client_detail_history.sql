WITH numbered AS (
    SELECT path, row_number() OVER by_age AS export_no, lead(mtime) OVER by_age AS next_mtime
    FROM sheets
    WHERE format = 'xls' AND report = 'clients' AND is_sound
    WINDOW by_age AS (PARTITION BY account ORDER BY mtime, path)
),
states AS (
    SELECT * FROM workbook_rows JOIN numbered USING (path)
    WHERE trim(ucc, ' ') <> ''
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY path, ucc)
),
stretches AS (
    SELECT *, export_no - row_number() OVER (PARTITION BY account, ucc, investor, email ORDER BY export_no) AS stretch
    FROM states
)
SELECT account, ucc, row_number() OVER (PARTITION BY account, ucc ORDER BY min(export_no)) AS version, investor, email,
    min(mtime) AS valid_from, last(next_mtime ORDER BY export_no) AS valid_to
FROM stretches
GROUP BY account, ucc, investor, email, stretch
