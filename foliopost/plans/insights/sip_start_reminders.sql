SELECT account, ucc, investor, email AS to_address, count(*) AS n_plans, min(start_day) AS first_start,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_instalment
FROM sips JOIN contacts USING (account, ucc)
WHERE is_latest AND status IN ('Active', 'Pending') AND start_day BETWEEN '2024-01-23' AND '2024-01-29'
GROUP BY account, ucc, investor, email
