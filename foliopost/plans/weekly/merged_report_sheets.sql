WITH carried AS (
    SELECT account, report, [
        h FOR h, i IN header IF trim(h, ' ') <> '' AND list_position(header, h) = i
            AND (report = 'clients' OR h <> required[1])
    ] AS names
    FROM mixed_run_sheets
),
heads AS (
    SELECT account, o.report, CASE o.report WHEN 'sips' THEN 'sip' ELSE 'lumpsum' END AS product, c.names AS own,
        o.names AS other, [h FOR h IN c.names IF h <> 'Client Code (UCC)' AND list_contains(o.names, h)] AS shared
    FROM carried c JOIN carried o USING (account)
    WHERE c.report = 'clients' AND o.report <> 'clients'
)
SELECT account, product, CAST(0 AS BIGINT) AS line_no,
    [CASE WHEN h = 'Client Code (UCC)' THEN 'UCC' WHEN list_contains(shared, h) THEN h || '_x' ELSE h END FOR h IN own]
        || [CASE WHEN list_contains(shared, h) THEN h || '_y' ELSE h END FOR h IN other] AS cells
FROM heads
UNION ALL
SELECT account, product, row_number() OVER (PARTITION BY account, product ORDER BY c.row_pos, r.row_pos),
    [CASE WHEN h = 'Client Code (UCC)' THEN c.ucc ELSE nullif(c.cells[list_position(c.header, h)], '') END FOR h IN own]
        || [CASE WHEN product = 'sip' AND h = 'SIP Submission Date' THEN CAST(r.submitted_at AS VARCHAR)
                 WHEN product = 'lumpsum' AND h = 'Transaction Date' THEN CAST(r.txn_date AS VARCHAR)
                 ELSE nullif(r.cells[list_position(r.header, h)], '') END FOR h IN other]
FROM mixed_run_rows r JOIN heads USING (account, report) JOIN mixed_run_rows c USING (account, ucc)
WHERE c.report = 'clients' AND (product = 'sip' AND r.is_due
    OR r.txn_type = 'Purchase (PIP)' AND r.amount IS NOT NULL AND r.txn_date BETWEEN '2024-01-15' AND '2024-01-22')
