SELECT account,
    CASE WHEN count(*) < 3 THEN 'missing_report' WHEN bool_and(is_sound) THEN 'done' ELSE 'bad_header' END AS status,
    (SELECT count(*) FROM outboxes o WHERE source = 'xls' AND o.account = s.account) AS n_messages,
    (SELECT count(*) FROM all_items i WHERE source = 'xls' AND i.account = s.account) AS n_items
FROM sheets s
WHERE format = 'xls' AND is_newest
GROUP BY account
