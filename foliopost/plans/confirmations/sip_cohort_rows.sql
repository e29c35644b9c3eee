SELECT account, ucc, investor, client_pos, row_pos, scheme,
    count(*) OVER (PARTITION BY account, ucc, investor) AS n_items,
    CASE WHEN n_items = 1 THEN 'single' ELSE 'multiple' END AS cohort
FROM sips JOIN clients USING (account, ucc)
WHERE in_week AND trim(investor, ' ') <> ''
