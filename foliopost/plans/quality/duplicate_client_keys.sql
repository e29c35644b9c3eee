SELECT *, n_due * (n_rows - 1) AS n_surplus
FROM (
    SELECT account, ucc, count(*) AS n_rows,
        count(DISTINCT investor) FILTER (trim(investor, ' ') <> '') AS n_names,
        count(DISTINCT email) FILTER (trim(email, ' ') <> '') AS n_emails,
        last(email ORDER BY client_pos) AS last_email,
        (SELECT count(*) FROM due d WHERE d.account = c.account AND d.ucc = c.ucc AND in_week) AS n_due
    FROM clients c
    GROUP BY account, ucc
)
WHERE n_rows > 1
