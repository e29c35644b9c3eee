SELECT product, row_pos, account, event_date, received_at,
    count(*) FILTER (received_at <= as_of AND CASE product
        WHEN 'sip' THEN submitted_at BETWEEN as_of - INTERVAL 7 DAY AND as_of
        ELSE event_date BETWEEN CAST(as_of AS DATE) - 7 AND CAST(as_of AS DATE) END) AS n_runs
FROM (SELECT *, week_start + unnest([-7, 0, 7, 14]) + TIME '09:00:00' AS as_of FROM due)
GROUP BY product, row_pos, account, event_date, received_at
HAVING n_runs <> 1
