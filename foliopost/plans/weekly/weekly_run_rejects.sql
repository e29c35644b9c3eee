WITH gaps AS (
    SELECT account, ucc, bool_or(coalesce(trim(investor, ' '), '') = '') AS lacks_name,
        bool_or(coalesce(trim(email, ' '), '') = '') AS lacks_email
    FROM run_rows
    WHERE format = 'xls' AND report = 'clients' AND trim(ucc, ' ') <> ''
    GROUP BY account, ucc
)
SELECT account, report, row_pos,
    CASE WHEN submitted_at IS NULL AND txn_date IS NULL THEN 'bad_date'
         WHEN amount IS NULL THEN 'bad_amount'
         WHEN is_due AND lacks_name THEN 'missing_name'
         WHEN is_due AND lacks_email THEN 'missing_email' END AS reason
FROM run_rows LEFT JOIN gaps USING (account, ucc)
WHERE format = 'xls' AND report <> 'clients' AND reason IS NOT NULL
