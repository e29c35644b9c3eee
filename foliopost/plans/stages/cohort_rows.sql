SELECT account, ucc, investor, client_pos, row_pos, scheme
FROM sips JOIN clients USING (account, ucc)
WHERE in_week AND trim(investor, ' ') <> ''
QUALIFY count(*) OVER (PARTITION BY account, ucc, investor) > 1
