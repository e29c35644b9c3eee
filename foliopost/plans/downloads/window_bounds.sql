SELECT path, account, mtime - INTERVAL 7 DAY AS window_start, mtime AS window_end,
    strftime(window_start, '%d-%m-%Y') AS from_date,
    CASE WHEN previous IS NOT NULL THEN greatest(date_diff('day', previous, window_start) - 1, 0) END AS uncovered_days
FROM (
    SELECT *, lag(mtime) OVER (PARTITION BY account ORDER BY mtime, path) AS previous
    FROM exports
    WHERE report = 'transactions'
)
