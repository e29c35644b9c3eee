WITH pairs AS (
    SELECT row_pos, account, ucc, investor AS txn_name, listed_name,
        regexp_extract_all(lower(txn_name), '[^ ]+') AS theirs, regexp_extract_all(lower(listed_name), '[^ ]+') AS ours
    FROM fund_transactions
    JOIN (
        SELECT account, ucc, arg_max(investor, client_pos) AS listed_name
        FROM clients WHERE trim(investor, ' ') <> '' GROUP BY account, ucc
    ) USING (account, ucc)
    WHERE trim(investor, ' ') <> ''
)
SELECT row_pos, account, ucc, txn_name, listed_name,
    CASE WHEN list_sort(theirs) = list_sort(ours) THEN 'reordered'
         WHEN theirs[-1] = ours[-1] AND unicode(theirs[1]) = unicode(ours[1]) THEN 'abbreviated'
         ELSE 'different' END AS mismatch
FROM pairs
WHERE theirs <> ours
