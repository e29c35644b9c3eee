SELECT account, account_name,
    (SELECT count(DISTINCT ucc) FROM clients c WHERE c.account = a.account) AS n_clients,
    (SELECT count(*) FROM messages m WHERE m.account = a.account AND kind = 'sip_single') AS n_sip_single,
    (SELECT count(*) FROM messages m WHERE m.account = a.account AND kind = 'sip_digest') AS n_sip_digest,
    (SELECT count(*) FROM messages m WHERE m.account = a.account AND kind = 'lumpsum') AS n_lumpsum,
    (SELECT count(*) - count(DISTINCT (ucc, investor)) FROM messages m WHERE m.account = a.account) AS n_both,
    (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM items i
        WHERE i.account = a.account AND product = 'lumpsum') AS lumpsum_total
FROM distributor_accounts a
