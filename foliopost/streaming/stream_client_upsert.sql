SELECT account, ucc, arg_max(investor, client_pos) FILTER (trim(investor, ' ') <> '') AS investor,
    arg_max(email, client_pos) FILTER (trim(email, ' ') <> '') AS email,
    arg_max(mobile, client_pos) FILTER (trim(mobile, ' ') <> '') AS mobile,
    max(client_pos) AS last_pos, count(*) AS n_rows
FROM clients
GROUP BY account, ucc
