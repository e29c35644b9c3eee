SELECT *, count(DISTINCT report) OVER (PARTITION BY account) = 3 AS full_set
FROM (
    SELECT account, row_number() OVER (PARTITION BY account ORDER BY mtime DESC, path) AS recency, path, mtime, report
    FROM exports
    WHERE format = 'xls'
    QUALIFY recency <= 3
)
