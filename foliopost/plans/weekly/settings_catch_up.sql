WITH rewritten AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(trim(coalesce(submission_date, transaction_date), ' '),
        '^(\d\d?)\.(\d\d?)\.(\d{4})( |$)', '\1-\2-\3\4'),
        '^(\d{4})-(\d\d?)-(\d\d?)( |$)', '\3-\2-\1\4'),
        '^(\d\d?)-(\d\d?)-(\d\d)( |$)', '\1-\2-20\3\4') AS text
    FROM mixed_run_rows
    WHERE report <> 'clients' AND NOT is_due
),
reread AS (
    SELECT *, coalesce(submitted_at, txn_date,
        CASE WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}( \d\d?:\d\d(:\d\d)?)?')
             THEN try_strptime(text, ['%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S']) END) AS moment
    FROM rewritten
),
recipients AS (
    SELECT * FROM mixed_run_rows
    WHERE report = 'clients' AND trim(investor, ' ') <> '' AND trim(email, ' ') <> ''
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY account, ucc)
)
SELECT account, CASE r.report WHEN 'sips' THEN 'sip' ELSE 'lumpsum' END AS product, r.row_pos, ucc, c.investor,
    c.email AS to_address, CAST(moment AS DATE) AS item_date,
    CASE WHEN coalesce(r.submitted_at, r.txn_date) IS NULL THEN 'date_format' ELSE 'purchase_type' END AS cause
FROM reread r JOIN recipients c USING (account, ucc)
WHERE CASE r.report WHEN 'sips' THEN moment BETWEEN '2024-01-15 09:00:00' AND '2024-01-22 09:00:00'
    ELSE r.txn_type IN ('Purchase (PIP)', 'purchase (pip)', 'Switch In') AND r.amount >= 10000
        AND item_date BETWEEN '2024-01-15' AND '2024-01-22' END
