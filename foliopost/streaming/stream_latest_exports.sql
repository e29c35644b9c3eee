SELECT account, max(path) FILTER (report = 'clients') AS clients_path, max(path) FILTER (report = 'sips') AS sips_path,
    max(path) FILTER (report = 'transactions') AS transactions_path, max(mtime) AS last_mtime,
    count(*) = 3 AND count(DISTINCT CAST(mtime AS DATE)) = 1 AS is_ready
FROM (SELECT * FROM exports QUALIFY row_number() OVER (PARTITION BY account, report ORDER BY mtime DESC, path DESC) = 1)
GROUP BY account
