SELECT account, report, last(e.path ORDER BY e.mtime, e.path) AS path, max(e.mtime) AS mtime,
    count(e.path) AS n_exports,
    CASE WHEN count(e.path) = 0 THEN 'missing' WHEN max(e.mtime) < '2024-01-22' THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT DISTINCT account, report FROM report_files, layouts) LEFT JOIN exports e USING (account, report)
GROUP BY account, report
