WITH cells AS (
    SELECT account, row_pos, unnest(['submission_date', 'start_date', 'installment_amt']) AS column_name,
        unnest([submission_date, start_date, installment_amt]) AS cell
    FROM sip_register
    UNION ALL
    SELECT account, row_pos, unnest(['transaction_date', 'investment_amt']), unnest([transaction_date, investment_amt])
    FROM fund_transactions
)
SELECT account, column_name,
    CASE WHEN coalesce(trim(cell, ' '), '') = '' THEN 'blank'
         WHEN column_name LIKE '%amt' THEN
            CASE WHEN amount IS NULL THEN 'unreadable' WHEN cell LIKE '%,%' THEN 'grouped' ELSE 'plain' END
         WHEN moment IS NULL THEN 'unreadable'
         ELSE CASE WHEN upper(cell) <> lower(cell) THEN 'month_name' WHEN cell LIKE '%/%' THEN 'slash' ELSE 'dash' END
            || CASE WHEN cell LIKE '%:%' THEN '_time' ELSE '' END END AS shape,
    count(*) AS n_cells, min(row_pos) AS first_row_pos
FROM cells LEFT JOIN dates USING (cell) LEFT JOIN amounts USING (cell)
GROUP BY account, column_name, shape
