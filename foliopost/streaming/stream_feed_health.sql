SELECT account, product, CAST(received_at AS DATE) AS received_date, count(*) AS n_rows,
    count(*) FILTER (event_date IS NULL) AS n_bad_date, count(*) FILTER (amount IS NULL) AS n_bad_amount,
    count(*) FILTER (is_listed IS NULL) AS n_no_client,
    count(*) FILTER (CAST(received_at AS DATE) - event_date >= 2) AS n_late
FROM feed LEFT JOIN (SELECT DISTINCT account, ucc, true AS is_listed FROM clients) USING (account, ucc)
GROUP BY account, product, received_date
