SELECT account, product, outcome, count(*) AS n_rows
FROM (
    SELECT account, product,
        CASE WHEN event_date IS NULL THEN 'bad_date'
             WHEN product = 'lumpsum' AND amount IS NULL THEN 'bad_amount'
             WHEN NOT is_investment THEN 'other_type'
             WHEN NOT in_week THEN 'outside_week'
             WHEN product = 'lumpsum' AND amount < 10000 THEN 'below_minimum'
             WHEN NOT EXISTS (FROM clients c WHERE c.account = f.account AND c.ucc = f.ucc) THEN 'no_client'
             WHEN NOT EXISTS (FROM reachable c WHERE c.account = f.account AND c.ucc = f.ucc) THEN 'no_contact'
             ELSE 'confirmed' END AS outcome
    FROM feed f
)
GROUP BY account, product, outcome
