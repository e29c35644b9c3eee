-- What reports_to_receipts gives for exports that are stored as rows or text. SQL can't decode a binary workbook.
WITH digests AS (
    SELECT account, c.investor, count(*) AS n_items, min(c.row_pos) AS client_pos,
        trim(arg_max(c.email, c.row_pos), ' ') AS to_address,
        CASE WHEN r.report = 'transactions' THEN 3 WHEN count(*) = 1 THEN 1 ELSE 2 END AS kind_no
    FROM mixed_run_rows r JOIN mixed_run_rows c USING (account, ucc)
    WHERE r.is_due AND c.report = 'clients' AND trim(c.investor, ' ') <> '' AND trim(c.email, ' ') <> ''
    GROUP BY account, c.investor, r.report
),
standing AS (
    SELECT translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box,
        CASE left(reply, 1) WHEN '2' THEN 'accepted' WHEN '5' THEN 'refused' ELSE 'deferred' END AS outcome
    FROM mail_answers
    WHERE valid_from <= '2024-01-22 09:00:00'
    QUALIFY row_number() OVER (PARTITION BY box ORDER BY valid_from DESC, answer_id DESC) = 1
)
SELECT account, investor, ['sip_single', 'sip_digest', 'lumpsum'][kind_no] AS kind,
    row_number() OVER (PARTITION BY account ORDER BY kind_no, n_items DESC, client_pos) AS send_no, to_address, n_items,
    CASE WHEN regexp_full_match(to_address, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
         THEN coalesce(outcome, 'accepted') ELSE 'bad_address' END AS status
FROM digests LEFT JOIN standing ON box = lower(to_address)
