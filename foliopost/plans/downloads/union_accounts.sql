SELECT account, report, row_pos, title AS header, cells[list_position(r.header, title)] AS value
FROM (SELECT *, unnest(list_distinct(header)) AS title FROM workbook_rows WHERE is_newest) r
WHERE trim(title, ' ') <> '' AND value IS NOT NULL
