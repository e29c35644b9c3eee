WITH stored_runs (as_of, seen_until) AS (VALUES
    (TIMESTAMP '2024-01-15 09:00:00', TIMESTAMP '2024-01-15 09:00:00'),
    (TIMESTAMP '2024-01-22 09:00:00', TIMESTAMP 'infinity')
),
digests AS (
    SELECT CAST(as_of AS DATE) AS as_of_date, account, ucc, investor,
        CASE WHEN product = 'lumpsum' THEN 'lumpsum' WHEN count(*) = 1 THEN 'sip_single' ELSE 'sip_digest' END AS kind,
        count(*) AS n_items
    FROM due JOIN reachable USING (account, ucc), stored_runs
    WHERE received_at <= seen_until AND CASE product
        WHEN 'sip' THEN submitted_at BETWEEN as_of - INTERVAL 7 DAY AND as_of
        ELSE event_date BETWEEN CAST(as_of AS DATE) - 7 AND CAST(as_of AS DATE) END
    GROUP BY as_of, account, ucc, investor, product
)
SELECT *, sha256(concat_ws(':', account, ucc, investor, kind, as_of_date)) AS message_id FROM digests
