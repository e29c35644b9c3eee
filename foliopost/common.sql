-- Tables shared by the jobs' SQL statements, in DuckDB's dialect. They favour plainness over speed.
WITH
layouts (report, header_pos, footer_rows, required, optional) AS (VALUES
    ('clients', 1, 2, ['Client Code (UCC)', 'Investor', 'E-Mail ID'], ['Mobile']),
    ('sips', 1, 1, ['UCC', 'Scheme', 'Installment Amt', 'SIP Submission Date', 'SIP Start Date'], ['Reg No', 'Status']),
    ('transactions', 2, 5, ['Client Code ( UCC )', 'Investor', 'Scheme', 'Investment Amt', 'Transaction Date'],
        ['Order No', 'Transaction Type', 'Channel'])
),

-- Downloaded files and their rows.
labelled_files AS (
    SELECT *, CASE WHEN contains(path, 'ActiveTrading') THEN 'clients'
                   WHEN contains(path, 'Lumpsum_Report') THEN 'transactions' ELSE 'sips' END AS report
    FROM report_files
),
exports AS (
    SELECT *, right(path, 3) AS format,
        row_number() OVER (PARTITION BY account, report, right(path, 3) ORDER BY mtime DESC, path DESC) = 1 AS is_newest
    FROM labelled_files
    WHERE right(path, 4) IN ('.xls', '.csv')
),
text_lines AS (
    SELECT path, generate_subscripts(lines, 1) - 1 AS row_pos, regexp_replace(unnest(lines), '\r?\n$', '') AS line
    FROM (
        SELECT path, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '[^\n]*\n|[^\n]+') AS lines
        FROM exports WHERE format = 'csv'
    )
),
text_cells AS (
    SELECT path, row_pos, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM text_lines
),
grid AS (
    SELECT path, row_pos, cells FROM report_rows WHERE right(path, 4) = '.xls'
    UNION ALL
    SELECT path, row_pos, cells[:list_max([CASE WHEN cell IS NULL THEN 0 ELSE i END FOR cell, i IN cells])]
    FROM text_cells
),
sheets AS (
    SELECT e.* EXCLUDE (content), l.* EXCLUDE (report), coalesce(h.cells, []) AS header, x.last_pos,
        coalesce(x.n_rows, 0) AS n_rows, list_has_all(coalesce(h.cells, []), l.required) AS is_sound
    FROM exports e
    JOIN layouts l USING (report)
    LEFT JOIN grid h ON h.path = e.path AND h.row_pos = l.header_pos
    LEFT JOIN (SELECT path, max(row_pos) AS last_pos, count(*) AS n_rows FROM grid GROUP BY path) x ON x.path = e.path
),
sheet_rows AS (
    SELECT path, account, mtime, report, format, is_newest, header, row_pos, cells,
        row_pos > header_pos AS below_header,
        row_pos > last_pos - footer_rows AS in_footer,
        report = 'clients' AND row_pos = 3 AS is_skipped,
        cells[list_position(header, required[1])] AS code_cell,
        regexp_replace(code_cell, '^([0-9]+)\.0$', '\1') AS ucc,
        CASE WHEN report <> 'sips' THEN cells[list_position(header, 'Investor')] END AS investor,
        CASE WHEN report = 'clients' THEN cells[list_position(header, 'E-Mail ID')] END AS email,
        CASE WHEN report = 'clients' THEN cells[list_position(header, 'Mobile')] END AS mobile,
        CASE WHEN report <> 'clients' THEN cells[list_position(header, 'Scheme')] END AS scheme,
        CASE WHEN report = 'sips' THEN cells[list_position(header, 'Installment Amt')] END AS installment_amt,
        CASE WHEN report = 'sips' THEN cells[list_position(header, 'SIP Submission Date')] END AS submission_date,
        CASE WHEN report = 'sips' THEN cells[list_position(header, 'SIP Start Date')] END AS start_date,
        CASE WHEN report = 'sips' THEN cells[list_position(header, 'Reg No')] END AS reg_no,
        CASE WHEN report = 'sips' THEN cells[list_position(header, 'Status')] END AS status,
        CASE WHEN report = 'transactions' THEN cells[list_position(header, 'Investment Amt')] END AS investment_amt,
        CASE WHEN report = 'transactions' THEN cells[list_position(header, 'Transaction Date')] END AS transaction_date,
        CASE WHEN report = 'transactions' THEN cells[list_position(header, 'Order No')] END AS order_no,
        CASE WHEN report <> 'transactions' THEN NULL
             WHEN list_contains(header, 'Transaction Type') THEN cells[list_position(header, 'Transaction Type')]
             ELSE 'Purchase (PIP)' END AS txn_type,
        CASE WHEN report = 'transactions' THEN cells[list_position(header, 'Channel')] END AS channel
    FROM sheets JOIN grid USING (path)
    WHERE is_sound
),
current_sheet_rows AS (SELECT * FROM sheet_rows WHERE format = 'xls' AND is_newest),

-- The meaning of every date cell and amount cell that occurs.
date_parts AS (
    SELECT cell, regexp_extract(
        trim(cell, ' '), '^(\d\d?)(-\d\d?-|/\d\d?/|-[A-Za-z]{3}-)(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
        ['d', 'm', 'y', 'hh', 'mm', 'ss']) AS p
    FROM (
        SELECT unnest([submission_date, start_date]) AS cell FROM sip_register
        UNION SELECT transaction_date FROM fund_transactions
        UNION SELECT unnest([submission_date, transaction_date]) FROM sheet_rows
    )
),
dates AS (
    SELECT cell, try_strptime(
        concat_ws(' ', p.d, p.m[2:-2], p.y, lpad(p.hh, 2, '0'), lpad(p.mm, 2, '0'), lpad(p.ss, 2, '0')),
        ['%d %m %Y %H %M %S', '%d %b %Y %H %M %S']) AS moment
    FROM date_parts
    WHERE p.y > '0000'
),
amounts AS (
    SELECT cell, CAST(
        CASE WHEN trim(cell, ' ') = '' THEN '0'
             ELSE nullif(regexp_extract(replace(cell, ',', ''), '^ *(-?\d{1,15}(\.\d+)?) *$', 1), '') END
        AS DECIMAL(18, 2)) AS amount
    FROM (
        SELECT installment_amt AS cell FROM sip_register
        UNION SELECT investment_amt FROM fund_transactions
        UNION SELECT investment_amt FROM sheet_rows
        UNION SELECT ''
    )
),

-- Data rows of the sound exports, and those of the accounts that a weekly run takes.
data_rows AS (
    SELECT r.*, s.moment AS submitted_at, CAST(t.moment AS DATE) AS txn_date, a.amount,
        coalesce(s.moment BETWEEN '2024-01-15 09:00:00' AND '2024-01-22 09:00:00'
            OR txn_type = 'Purchase (PIP)' AND a.amount >= 10000
                AND CAST(t.moment AS DATE) BETWEEN '2024-01-15' AND '2024-01-22', false) AS is_due
    FROM sheet_rows r
    LEFT JOIN dates s ON s.cell = r.submission_date
    LEFT JOIN dates t ON t.cell = r.transaction_date
    LEFT JOIN amounts a ON a.cell = coalesce(r.investment_amt, '')
    WHERE below_header AND NOT in_footer AND NOT is_skipped
),
workbook_rows AS (SELECT * FROM data_rows WHERE format = 'xls'),
run_rows AS (
    SELECT * FROM data_rows
    SEMI JOIN (
        SELECT account, format FROM sheets WHERE is_newest AND is_sound GROUP BY ALL HAVING count(*) = 3
    ) USING (account, format)
    WHERE is_newest
),
-- The exports that a run takes if it accepts both formats.
mixed_run_sheets AS (
    SELECT * FROM (
        SELECT * FROM sheets QUALIFY row_number() OVER (PARTITION BY account, report ORDER BY mtime DESC, path DESC) = 1
    )
    QUALIFY count_if(is_sound) OVER (PARTITION BY account) = 3
),
mixed_run_rows AS (SELECT * FROM data_rows SEMI JOIN mixed_run_sheets USING (path) WHERE trim(ucc, ' ') <> ''),

-- The feed.
clients AS (SELECT * FROM client_list WHERE trim(ucc, ' ') <> ''),
reachable AS (SELECT * FROM clients WHERE trim(investor, ' ') <> '' AND trim(email, ' ') <> ''),
contacts AS (SELECT * FROM reachable QUALIFY client_pos = max(client_pos) OVER (PARTITION BY account, ucc)),
sips AS (
    SELECT r.*, s.moment AS submitted_at, CAST(f.moment AS DATE) AS start_day, a.amount,
        s.moment BETWEEN '2024-01-15 09:00:00' AND '2024-01-22 09:00:00' AS in_week,
        row_number() OVER (PARTITION BY account, reg_no ORDER BY received_at DESC, row_pos DESC) = 1 AS is_latest
    FROM sip_register r
    LEFT JOIN dates s ON s.cell = r.submission_date
    LEFT JOIN dates f ON f.cell = r.start_date
    LEFT JOIN amounts a ON a.cell = coalesce(r.installment_amt, '')
),
transactions AS (
    SELECT r.*, CAST(d.moment AS DATE) AS txn_date, a.amount,
        CAST(d.moment AS DATE) BETWEEN '2024-01-15' AND '2024-01-22' AS in_week,
        txn_type IS NOT DISTINCT FROM 'Purchase (PIP)' AS is_purchase,
        row_number() OVER (PARTITION BY account, order_no ORDER BY received_at DESC, row_pos DESC) = 1 AS is_latest
    FROM fund_transactions r
    LEFT JOIN dates d ON d.cell = r.transaction_date
    LEFT JOIN amounts a ON a.cell = coalesce(r.investment_amt, '')
),
settled_purchases AS (
    SELECT *, CAST(date_trunc('week', txn_date) AS DATE) AS week_start
    FROM transactions WHERE is_latest AND is_purchase AND txn_date IS NOT NULL AND amount > 0
),
feed AS (
    SELECT 'sip' AS product, row_pos, account, ucc, reg_no AS ref_no, scheme, start_date, amount,
        installment_amt AS amount_text, CAST(submitted_at AS DATE) AS event_date, submitted_at, received_at, in_week,
        is_latest, true AS is_investment, submitted_at IS NOT NULL AS is_due
    FROM sips
    UNION ALL
    SELECT 'lumpsum', row_pos, account, ucc, order_no, scheme, NULL, amount,
        CASE WHEN amount < 0 THEN '-' ELSE '' END || format('{:,}', CAST(floor(abs(amount)) AS BIGINT))
            || right(CAST(amount AS VARCHAR), 3),
        txn_date, NULL, received_at, in_week,
        is_latest, is_purchase, coalesce(is_purchase AND amount >= 10000 AND txn_date IS NOT NULL, false)
    FROM transactions
),
due AS (SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM feed WHERE is_due),

-- Items and messages, for each source and way of grouping.
all_items AS (
    SELECT source, account, ucc, investor, email, client_pos, product, row_pos, scheme, start_date, amount, amount_text,
        CASE WHEN source = 'feed by week' THEN week_start END AS week_start,
        CASE WHEN source <> 'feed by name' THEN ucc END AS code_key
    FROM due JOIN reachable USING (account, ucc), (VALUES ('feed'), ('feed by name'), ('feed by week')) AS s (source)
    WHERE in_week OR source = 'feed by week'
    UNION ALL
    SELECT format, account, ucc, c.investor, c.email, c.row_pos,
        CASE r.report WHEN 'sips' THEN 'sip' ELSE 'lumpsum' END, r.row_pos, r.scheme, r.start_date, r.amount,
        CASE r.report WHEN 'sips' THEN r.installment_amt
             ELSE format('{:,}', CAST(floor(r.amount) AS BIGINT)) || right(CAST(r.amount AS VARCHAR), 3) END,
        NULL, ucc
    FROM run_rows r JOIN run_rows c USING (format, account, ucc)
    WHERE r.is_due AND c.report = 'clients'
        AND trim(ucc, ' ') <> '' AND trim(c.investor, ' ') <> '' AND trim(c.email, ' ') <> ''
),
numbered_items AS (
    SELECT *, row_number() OVER (digest ORDER BY client_pos, row_pos) AS item_no,
        CASE WHEN product = 'lumpsum' THEN 'lumpsum'
             WHEN count(*) OVER digest = 1 THEN 'sip_single' ELSE 'sip_digest' END AS kind,
        -- An escaped value holds no '<', so '<<' can stand in for its braces until all placeholders are filled.
        [replace(replace(replace(replace(coalesce(v, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '{', '<<')
            FOR v IN [investor, scheme, start_date, amount_text]] AS escaped
    FROM all_items
    WINDOW digest AS (PARTITION BY source, week_start, account, code_key, investor, product)
),
all_lines AS (
    SELECT i.*, t.subject, t.sender_name || ' <' || t.sender_address || '>' AS from_address,
        replace(replace(t.greeting_html, '{investor}', escaped[1]), '<<', '{') AS greeting,
        replace(replace(t.closing_html, '{investor}', escaped[1]), '<<', '{') AS closing,
        replace(replace(replace(replace(replace(replace(t.item_html, '{n}', CAST(item_no AS VARCHAR)),
            '{investor}', escaped[1]), '{scheme}', escaped[2]), '{start_date}', escaped[3]), '{amount}', escaped[4]),
            '<<', '{') AS item_html
    FROM numbered_items i JOIN message_templates t USING (kind)
),
all_messages AS (
    SELECT source, week_start, account, last(ucc ORDER BY item_no) AS ucc, investor, product, kind, from_address,
        subject, last(email ORDER BY item_no) AS to_address,
        greeting || string_agg(item_html, '' ORDER BY item_no) || closing AS body_html,
        count(*) AS n_items, min(client_pos) AS client_pos, count(DISTINCT ucc) AS n_codes
    FROM all_lines
    GROUP BY source, week_start, account, code_key, investor, product, kind, from_address, subject, greeting, closing
),
items AS (SELECT * FROM all_lines WHERE source = 'feed'),
messages AS (SELECT * FROM all_messages WHERE source = 'feed'),
outboxes AS (
    SELECT source, sha256(concat_ws(':', account, ucc, investor, kind, '2024-01-22')) AS message_id, account, ucc,
        investor, kind, from_address, to_address, subject, body_html, n_items, client_pos,
        DATE '2024-01-22' AS as_of_date
    FROM all_messages
)
